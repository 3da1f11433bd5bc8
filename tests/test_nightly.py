"""What the publishing jobs leave behind: tables, hash fields and documents."""

import json
import tempfile

from fundlens.plans.charts import publish_charts
from fundlens.sources.hashes import FolderHashStore, write_hash
from tests.frames import d, tables


def test_a_chart_is_one_document_and_leaves_others(spark):
    store = FolderHashStore(tempfile.mkdtemp(prefix="hash-"))
    write_hash(spark.createDataFrame([("7", "[]"), ("8", "old")], "field string, value string"), "charts", store)
    rows = [(8, d("01-05").date(), 0.5, None), (8, d("01-04").date(), 0.0, 0.25)]
    charts = spark.createDataFrame(rows, "fund_code long, business_day date, fund_growth double, index_growth double")
    publish_charts(charts, store, "charts")
    held = {r.field: json.loads(r.value) for r in store.read(spark, "charts").collect()}
    assert held == {"7": [], "8": [{"business_day": "2016-01-04", "fund_growth": 0.0, "index_growth": 0.25},
                                   {"business_day": "2016-01-05", "fund_growth": 0.5}]}
