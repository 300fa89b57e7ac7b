"""Place checks, ingest stamping, landing names and the bronze writer."""

import datetime as dt
import json
from stratus.sources.bronze import land_documents, read_landed


def test_landing_round_trip(spark, tmp_path):
    # Made-up documents, one with a line break inside a string value.
    docs = [
        (dt.date(2027, 1, 1), '{"a":1,"t":"x\\ny"}'),
        (dt.date(2027, 1, 1), '{"a":2}'),
        (dt.date(2027, 1, 2), '{"a":3,"alerts":[{"d":"long text"}]}'),
    ]
    df = spark.createDataFrame(docs, "ingest_date date, document string")
    root = str(tmp_path / "bronze")
    land_documents(df, root)
    def canon(day, text):
        return day, json.dumps(json.loads(text), sort_keys=True)

    got = sorted(canon(r.ingest_date, r.value) for r in read_landed(spark, root).collect())
    assert got == sorted(canon(d, v) for d, v in docs)
