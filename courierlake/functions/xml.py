"""Courier XML read with Spark's own ``from_xml``.

The parser decides what is well-formed, but it takes any root element, stops
after it, and compares names by the session's case rule.  So a body is read as
the content of an outer element, in which all that stands beside the root
shows, and elements whose names differ from known ones in case only are renamed
before.  Values keep their white space; a malformed body marks its own row only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

XML_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "wildcardColName": "other",
}

# Element names of one courier order status, in document-schema order, with
# the snake-case column names they are exposed under.
STATUS_FIELDS = [
    ("Number", "number"),
    ("Status", "status"),
    ("SecondStatus", "second_status"),
    ("StatusDateTime", "status_datetime"),
    ("Weight", "weight"),
    ("TrackingNumber", "tracking_number"),
    ("Cost", "cost"),
    ("CostPost", "cost_post"),
    ("Barcode", "barcode"),
    ("DeliveryRegion", "delivery_region"),
    ("GeographicArea", "geographic_area"),
    ("ClientName", "client_name"),
    ("DateDelivery", "date_delivery"),
    ("IsSelfPickup", "is_self_pickup"),
    ("IdContract", "id_contract"),
    ("OrderSumma", "order_summa"),
    ("OrderAssessedSumma", "order_assessed_summa"),
    ("RemainingDaysOfStorage", "remaining_days_of_storage"),
    ("GoodsList", "goods_list"),
]
# Only this element stays NULL when absent; every other absent string is "".
NULLABLE_STATUS_FIELDS = {"RemainingDaysOfStorage"}

# Settlement (agent report) elements; "Shiping" is the courier's wire spelling.
AGENT_REPORT_FIELDS = [
    ("AgentReportNumber", "agent_report_number"),
    ("Sum", "sum"),
    ("SumRefund", "sum_refund"),
    ("PaidOrder", "paid_order"),
    ("Commission", "commission"),
    ("ShipingCost", "shiping_cost"),
    ("ShipingCostAdditionally", "shiping_cost_additionally"),
    ("DistanceCost", "distance_cost"),
    ("SumPayment", "sum_payment"),
    ("SmsInform", "sms_inform"),
]

STATUS_ORDER = (
    "struct<"
    + ", ".join(f"{name}: string" for name, _ in STATUS_FIELDS)
    + ", Places: array<struct<Place: array<struct<_Number: string, _Barcode: string>>>>"
    + ", AgentReport: struct<"
    + ", ".join(f"{name}: string" for name, _ in AGENT_REPORT_FIELDS)
    + ">>"
)
ANSWER_ORDER = "struct<Status: array<string>, Message: array<string>>"

NAMES = ["Orders", "Order", "Message", "Places", "Place", "AgentReport"] + [n for n, _ in STATUS_FIELDS + AGENT_REPORT_FIELDS]

# What may stand before the root element and can't stand within another: byte-order mark, declaration, document type.
_DECLARATION = r"^\x{FEFF}?(?:<\?xml\s[^>]*\?>)?"
_DOCTYPE = r"(?s)^((?:\s|<\?.*?\?>|<!--.*?-->)*+)<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>"

# Comments and character data as they are (group 1), or a known name in another case (group 3).
_MISCASED = (
    r"(?s)(<!--.*?-->|<!\[CDATA\[.*?\]\]>)|(</?)(?!(?:{0})[\s/>])((?i:{0}))(?=[\s/>])".format("|".join(NAMES))
)


def orders_of(body: Column, order: str) -> Column:
    """Struct of a body: whether it is ``well_formed``, and the ``orders`` (of type ``order``) in a root ``Orders``."""
    content = F.regexp_replace(F.regexp_replace(F.coalesce(body, F.lit("")), _DECLARATION, ""), _DOCTYPE, "$1")
    # Doubling the name makes it an unknown one, and leaves what group 1 holds unchanged.
    named = F.regexp_replace(content, _MISCASED, "$1$2$3$3")
    schema = f"Orders array<struct<Order: array<{order}>>>, other array<string>, _VALUE string, {CORRUPT} string"
    parsed = F.from_xml(F.concat(F.lit("<_body_>"), named, F.lit("</_body_>")), schema, XML_READ_OPTIONS)
    # One pass over the parse, so that no expression repeats it.
    return F.transform(F.array(parsed), _document)[0]


def _document(parsed: Column) -> Column:
    roots = F.coalesce(F.size(parsed["Orders"]), F.lit(0)) + F.coalesce(F.size(parsed["other"]), F.lit(0))
    beside = F.coalesce(parsed["_VALUE"], F.lit("")).rlike(r"\S")
    well_formed = parsed[CORRUPT].isNull() & (F.greatest(roots, F.lit(0)) == 1) & ~beside
    return F.struct(
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        F.when(well_formed, F.get(parsed["Orders"], F.lit(0))["Order"]).alias("orders"),
    )


def answer_fields(body: Column) -> Column:
    """Struct of the answer facts: well_formed, status_ok, message, single_status."""
    return F.transform(F.array(orders_of(body, ANSWER_ORDER)), _answer)[0]


def _answer(found: Column) -> Column:
    orders = F.coalesce(found["orders"], F.array())
    messages = F.flatten(F.transform(orders, lambda o: F.coalesce(o["Message"], F.array())))
    single = F.filter(orders, lambda o: F.size(F.coalesce(o["Status"], F.array())) == 1)
    return F.struct(
        found["well_formed"].alias("well_formed"),
        F.exists(single, lambda o: F.coalesce(o["Status"][0] == F.lit("Ok"), F.lit(False))).alias("status_ok"),
        F.get(messages, F.lit(0)).alias("message"),
        F.get(single, F.lit(0))["Status"][0].alias("single_status"),
    )


def document_fields(body: Column) -> Column:
    """Struct of a status document: ``reason`` (null if accepted) and ``orders``."""
    return F.transform(
        F.array(orders_of(body, STATUS_ORDER)),
        lambda found: F.struct(
            F.when(~found["well_formed"], F.lit("malformed")).when(F.coalesce(F.size(found["orders"]), F.lit(0)) < 1, F.lit("no_order")).alias("reason"),
            found["orders"].alias("orders"),
        ),
    )[0]


def status_ok(body: Column) -> Column:
    """The courier accepted the request: an ``Order`` with exactly one ``Status`` of exactly ``Ok``."""
    return answer_fields(body)["status_ok"]


def parcels_of(order: Column) -> Column:
    """The ``Place`` elements of an order, in document order."""
    return F.flatten(F.transform(F.coalesce(order["Places"], F.array()), lambda places: F.coalesce(places["Place"], F.array())))


def status_defaults(order: Column) -> list[Column]:
    """The status columns of one decoded ``Order`` with the schema's defaults applied."""
    cols = []
    for name, alias in STATUS_FIELDS:
        value = order[name]
        if name not in NULLABLE_STATUS_FIELDS:
            value = F.coalesce(value, F.lit(""))
        cols.append(value.alias(alias))
    return cols
