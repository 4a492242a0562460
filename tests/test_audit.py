"""Every message is accounted for, and what is lost is noticed."""

import collections
import datetime as dt

import pyarrow.parquet as pq
from cartflow.plans import jobs
from cartflow.sources.tables import purchase_records, table_path
from tests import pyref


def test_audit_accounts_for_every_message(spark, sf001):
    found = jobs.landing_audit(spark, sf001).collect()
    landed = {(r.record_partition, r.record_offset): r for r in jobs.land_purchase_events(spark, sf001).collect()}
    ids, want = {r.event_id for r in landed.values()}, collections.defaultdict(lambda: [0] * 5)
    for rec in pq.read_table(table_path(sf001, "purchase_records")).to_pylist():
        fields, at, _, _, _ = pyref.decode(rec["value"])
        arrived = rec["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        row, here = want[rec["partition"], arrived.date()], (rec["partition"], rec["offset"]) in landed
        row[0] += 1
        row[1] += here
        row[2] += here and arrived - at > dt.timedelta(minutes=10)
        row[3] += not here and fields[0] in ids
    got = {(r.partition, r.arrival_date): r for r in found}
    assert got.keys() == want.keys()
    for key, (records, here, late, known, _) in want.items():
        r = got[key]
        assert (r.record_count, r.landed_count, r.late_count, r.lost_count) == (records, here, late, 0)
        assert r.quarantined_count + r.repeat_count == records - here
        assert r.repeat_count <= known
