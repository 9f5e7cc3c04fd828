"""Order and delivery histories against plain walks over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from courierlake import jobs
from courierlake.plans import history
from courierlake.sources.tables import Tables, schema_of
from tests.compare import norm_rows, spark_rows

T = dt.datetime(2025, 5, 31, 23, 50)


def ordered(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def repaired(rows, columns):
    """Instant by instant: which row holds from each start or end on."""
    by_id = defaultdict(set)
    for r in rows:
        if r.fd is not None and r.td is not None and r.fd < r.td:
            by_id[r.id].add(tuple(r))
    fd, td = columns.index("fd"), columns.index("td")
    out = []
    for versions in by_id.values():
        last = None
        for at in sorted({v[fd] for v in versions} | {v[td] for v in versions}):
            alive = [v for v in versions if v[fd] <= at < v[td]]
            best = max(alive, key=lambda v: (v[fd], v[td], ordered(v[:fd])), default=None)
            if last is not None and (best is None or best[:fd] != last[:fd]):
                out.append((*last[:fd], last[fd], at))
                last = None
            if best is not None and last is None:
                last = (*best[:fd], at)
    return out


def test_repaired_order_history(spark, folder):
    orders = Tables(spark, folder).order_info
    got = jobs.repair_order_history(spark, folder)
    assert norm_rows(spark_rows(got)) == norm_rows(repaired(orders.collect(), orders.columns))
    again = history.repair_versions(got, "id")
    assert norm_rows(spark_rows(again)) == norm_rows(spark_rows(got))


def test_versions_that_nest_overlap_and_repeat(spark):
    random.seed(9)
    day = [dt.datetime(2025, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    columns = schema_of("order_info").fieldNames()
    rows = []
    for key in range(150):
        for _ in range(random.randrange(1, 9)):
            row = dict.fromkeys(columns) | {"id": key, "ff_order_id": 1, "time_from": random.choice([None, "", "a", "ё"]), "fd": random.choice(day), "td": random.choice([*day, None])}
            rows += [tuple(row.values())] * random.choice([1, 1, 2])
    table = spark.createDataFrame(rows, schema_of("order_info"))
    assert norm_rows(spark_rows(history.repair_versions(table, "id"))) == norm_rows(repaired(table.collect(), columns))


def with_statuses(deliveries, statuses):
    """The history without new keys, and the keys that must be new, from decoded statuses."""
    opened, owner, versions = defaultdict(list), {}, list(deliveries)
    for d in deliveries:
        if d.up == 0:
            owner[d.n] = d.ff_order_info_id
            if d.is_finalized == 0 and d.fd <= T < d.td:
                opened[d.ff_order_info_id].append(d)
    newest = {}
    for s in statuses:
        key = owner.get(s.delivery_n)
        if key in opened and max((d.fd, d.n) for d in opened[key])[0] <= s.received_at <= T:
            newest[key] = max(newest.get(key, (dt.datetime.min,)), (s.received_at, s.doc_id, s.order_pos, s.status))
    out, closed = [], set()
    for key, (*_, text) in newest.items():
        d = max(opened[key], key=lambda d: (d.fd, d.n))
        meaning = history.STATUS_MEANINGS.get(text.strip(" \t\r\n\f\v"))
        if meaning and meaning != d.normalized_status:
            closed |= {o.n for o in opened[key]}
            new = d.asDict() | {"n": None, "normalized_status": meaning, "is_finalized": int(meaning == "delivered"), "fd": T}
            out.append(tuple(new.values()))
    return [tuple((d.asDict() | ({"td": T} if d.n in closed else {})).values()) for d in versions] + out


def test_statuses_carried_into_deliveries(spark, folder):
    tb = Tables(spark, folder)
    got = jobs.apply_statuses(spark, folder, T)
    known = {r.n for r in tb.delivery_info.select("n").collect()}
    rows = got.collect()
    assert len({r.n for r in rows}) == len(rows)
    plain = [(None if r.n not in known else r.n, *tuple(r)[1:]) for r in rows]
    assert norm_rows(plain) == norm_rows(with_statuses(tb.delivery_info.collect(), jobs.decode_statuses(spark, folder).collect()))
    assert norm_rows(spark_rows(history.apply_statuses(got, tb.status_docs, T))) == norm_rows(rows)


def test_order_timeline(spark, folder):
    tb = Tables(spark, folder)
    numbers, delivered, events = defaultdict(set), {}, set()
    for o in tb.order_info.collect():
        numbers[o.id].add(o.ff_order_id)
        events.add((o.ff_order_id, o.fd, "version", None))
    known = {number for own in numbers.values() for number in own}
    events |= {(d.n, d.fd, "document", None if d.status is None else str(d.status)) for d in tb.doc_out.collect() if d.n in known}
    ok = {tuple(r) for r in tb.courier_answers.where(history.status_ok(tb.courier_answers.body)).collect()}
    events |= {(a.order_number, a.received_at, "answer", "accepted" if tuple(a) in ok else "rejected") for a in tb.courier_answers.collect() if a.order_number in known}
    for d in tb.delivery_info.collect():
        delivered[d.n] = numbers[d.ff_order_info_id]
        events |= {(number, d.fd, "delivery", d.normalized_status) for number in delivered[d.n]}
    for s in jobs.decode_statuses(spark, folder).collect():
        events |= {(number, s.received_at, "status", s.status) for number in delivered.get(s.delivery_n, ())}
    want, place = {}, defaultdict(int)
    for event in sorted(events, key=ordered):
        want[event] = place[event[0]]
        place[event[0]] += 1
    for minutes in (60, 60 * 24 * 400):
        got = history.order_timeline(tb.order_info, tb.doc_out, tb.courier_answers, tb.delivery_info, tb.status_docs, bucket_minutes=minutes).collect()
        assert len(got) == len(want) and {(r.order_number, r["at"], r.event, r.detail): r.pos for r in got} == want
