"""Plain-Python versions of the XML-based queries, used only to check the Spark jobs on small tables."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

from courierlake.functions.xml import AGENT_REPORT_FIELDS, STATUS_FIELDS


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse(body):
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None
    except Exception:
        return None


def _text(el):
    if el is None:
        return None
    if len(el) == 0:
        return el.text or ""
    return el.text


def status_ok(body: str) -> bool:
    root = parse(body)
    if root is None or root.tag != "Orders":
        return False
    for order in root.findall("Order"):
        statuses = order.findall("Status")
        if len(statuses) == 1 and (statuses[0].text or "") == "Ok" and len(statuses[0]) == 0:
            return True
    return False


def rejection_reason(body: str) -> str:
    root = parse(body)
    if root is None:
        return "malformed"
    orders = root.findall("Order") if root.tag == "Orders" else []
    for order in orders:
        msg = order.find("Message")
        if msg is not None:
            return _text(msg)
    for order in orders:
        statuses = order.findall("Status")
        if len(statuses) == 1:
            return "status:" + (_text(statuses[0]) or "")
        break
    return "other"


def decode(docs: list[dict]):
    """(statuses, rejects, parcels, settlements) as lists of tuples."""
    seen = {}
    for d in docs:
        seen.setdefault(d["doc_id"], d)
    statuses, rejects, parcels, settlements = [], [], [], []
    for doc_id, d in seen.items():
        root = parse(d["body"])
        if root is None:
            rejects.append((doc_id, d["delivery_n"], d["received_at"], "malformed"))
            continue
        orders = root.findall("Order") if root.tag == "Orders" else []
        if not orders:
            rejects.append((doc_id, d["delivery_n"], d["received_at"], "no_order"))
            continue
        for pos, o in enumerate(orders):
            row = [doc_id, pos, d["delivery_n"], d["received_at"]]
            for name, _ in STATUS_FIELDS:
                el = o.find(name)
                if el is None:
                    row.append(None if name == "RemainingDaysOfStorage" else "")
                elif name == "GoodsList" and len(el):
                    row.append("<open>")
                else:
                    row.append(_text(el))
            statuses.append(tuple(row))
            places = o.find("Places")
            if places is not None:
                for ppos, p in enumerate(places.findall("Place")):
                    parcels.append(
                        (doc_id, pos, ppos, d["delivery_n"], p.get("Number", ""), p.get("Barcode", ""))
                    )
            report = o.find("AgentReport")
            if report is not None:
                srow = [doc_id, pos, d["delivery_n"]]
                for name, _ in AGENT_REPORT_FIELDS:
                    el = report.find(name)
                    srow.append("" if el is None else _text(el))
                settlements.append(tuple(srow))
    return statuses, rejects, parcels, settlements
