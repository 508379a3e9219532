"""Fetching from the station API on executors, with a transport that serves
made-up replies from memory instead of the network."""

import json
import os
import uuid

import pytest

from sensorlake.plans import daily
from sensorlake.sources.api import fetch, fetch_report, http_sender, replies

RUN = "2023-11-22"
END = 1_700_611_200_000
H = 3_600_000


def _dim(kind, ident):
    return {"id": str(ident), "label": f"{kind} {ident}"}


def _series(station, sid, ph, cat):
    return {"service": _dim("service", sid), "offering": _dim("offering", sid),
            "feature": _dim("feature", station), "procedure": _dim("procedure", sid),
            "phenomenon": _dim("phenomenon", ph), "category": _dim("category", cat)}


# made-up API replies for one run date
REPLIES = {
    "stations/": [
        {"type": "Feature", "properties": {"id": 101, "label": "North"},
         "geometry": {"type": "Point", "coordinates": [4.25, 51.25]}},
        {"type": "Feature", "properties": {"id": 102, "label": "South"},
         "geometry": {"type": "Point", "coordinates": [4.5, 50.5]}},
    ],
    "stations/101?expanded=true": {
        "type": "Feature", "geometry": {"type": "Point", "coordinates": [4.25, 51.25]},
        "properties": {"id": 101, "label": "North", "network": "net-1",
                       "height": 5, "owner": {"name": "city", "since": [1999, None]},
                       "timeseries": {"9003": _series(101, 9003, 8, 8),
                                      "9002": _series(101, 9002, 8, 8),
                                      "9001": _series(101, 9001, 5, 5)}}},
    "stations/102?expanded=true": {
        "type": "Feature", "geometry": {"type": "Point", "coordinates": [4.5, 50.5]},
        "properties": {"id": 102, "label": "South", "timeseries": {}}},
    f"timeseries/9001/getData?timespan=PT23H/{RUN}": {
        "values": [{"timestamp": END - H, "value": 10.0}, {"timestamp": END, "value": None}]},
    f"timeseries/9002/getData?timespan=PT23H/{RUN}": {
        "values": [{"timestamp": END, "value": 40.0}]},
    f"timeseries/9003/getData?timespan=PT23H/{RUN}": {
        "values": [{"timestamp": END, "value": 100.0}]},
}


def serve(url, timeout):
    path = url.split("://api/", 1)[1]
    if path not in REPLIES:
        return 404, ""
    return 200, json.dumps(REPLIES[path])


def test_fetch_then_ingest(spark, scratch):
    docs = daily.ingest_day_from_api(spark, "http://api/", RUN, lake_root=scratch,
                                     transport=serve)
    got = {r.doc_key: r for r in docs.collect()}
    assert set(got) == {f"{RUN}/101/8.json", f"{RUN}/101/5.json"}
    # 9002 comes after 9003 in the station's series map, so it wins the shared key
    assert got[f"{RUN}/101/8.json"].series_id == "9002"
    for r in got.values():
        properties = json.loads(r.body)["properties"]
        assert (properties["network"], properties["height"]) == ("net-1", 5)
        assert properties["owner"] == {"name": "city", "since": [1999, None]}


def test_requests_are_spread_over_tasks(spark, scratch):
    requests = spark.range(400).selectExpr("'series' AS kind", "string(id) AS target_id", "'stations/' AS path")
    assert fetch(requests, http_sender("http://api/", serve), scratch) == 0
    files = replies(spark, scratch).select("_metadata.file_name").distinct().count()
    assert files == spark.sparkContext.defaultParallelism


def test_a_restarted_fetch_sends_only_what_is_unanswered(spark, scratch):
    calls = f"{scratch}/calls"
    os.makedirs(calls)

    def counting(url, timeout):  # tasks run in other processes, so calls are counted as files
        name = url.rsplit("/", 1)[1]
        earlier = len([f for f in os.listdir(calls) if f.startswith(f"{name}.")])
        open(f"{calls}/{name}.{uuid.uuid4().hex}", "w").close()
        fails = int(name) % 4  # how many bad replies come first
        return (200, "{}") if earlier >= fails else (503, "")

    requests = spark.range(40).selectExpr("'series' AS kind", "string(id) AS target_id", "concat('x/', id) AS path")
    send = http_sender("http://api/", counting)
    assert fetch(requests, send, f"{scratch}/ledger", attempts=3, quota=33, backoff_s=0, batch=10) > 0
    assert len(os.listdir(calls)) == 33 == replies(spark, f"{scratch}/ledger").count()
    assert fetch(requests, send, f"{scratch}/ledger", attempts=3, backoff_s=0) == 0
    report = {int(r.target_id): (r.n_attempts, r.status, r.answered)
              for r in fetch_report(requests, f"{scratch}/ledger").collect()}
    assert report == {i: (min(i % 4 + 1, 3), 503 if i % 4 == 3 else 200, i % 4 < 3) for i in range(40)}
    assert len(os.listdir(calls)) == sum(n for n, _, _ in report.values())
    fetch(requests, send, f"{scratch}/ledger", attempts=3)
    assert len(os.listdir(calls)) == sum(n for n, _, _ in report.values())


# made-up field names and values: fields that the ingest knows nothing about
ODD = {"3": {"slot": 3, "code": "3", "deep": [{"a": None, "b": [1.5, "NaN"]}], "sp ace": None}}
