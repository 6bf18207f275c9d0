"""Published documents hold what the data routes answer."""

import json

import pytest

from compare import duck_connection
from tickerlake.operators import documents
from tickerlake.plans import serving


def plain(row):
    return json.loads(json.dumps(row.asDict(recursive=True), default=str))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_documents_equal_the_routes(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {row.path: (json.loads(row.document), row.records) for row in serving.api_documents(spark, base).collect()}
    overview = plain(serving.overview_document(spark, base).first())
    rates = sum(overview["fx"][house] is not None for house in ("oficial", "binance"))
    sizes = len(overview["prices"]), len(overview["macro"])
    expected = {
        "/prices/latest": (overview["prices"], sizes[0]),
        "/macro/latest": (overview["macro"], sizes[1]),
        "/fx/latest": (overview["fx"], rates),
        "/overview": (overview, sum(sizes) + rates),
    }
    for route, table, columns in (
        ("prices", "raw_prices", ["ticker", "fecha", "open", "high", "low", "close", "volume"]),
        ("macro", "raw_macro", ["series_id", "fecha", "valor"]),
    ):
        histories = {}
        for row in duck_connection(base).sql(f"SELECT {', '.join(columns)} FROM {table} ORDER BY fecha").fetchall():
            histories.setdefault(row[0], []).append(dict(zip(columns, row)) | {"fecha": str(row[1])})
        expected |= {f"/{route}/{key}": (rows, len(rows)) for key, rows in histories.items()}
    assert found == expected


def test_odd_keys_and_empty_tables(spark):
    # Made-up series: one is named like the route of latest values.
    rows = [("latest", None, 1.0), (None, None, 1.0), ("a/b c", None, None)]
    facts = spark.createDataFrame(rows, "series_id string, fecha date, valor double")
    answers = documents.history_answers(facts, "macro", "series_id")
    assert [(row.path, json.loads(row.document), row.records) for row in answers.collect()] == [
        ("/macro/a/b c", [{"fecha": None, "series_id": "a/b c", "valor": None}], 1)
    ]
    assert documents.history_answers(facts.limit(0), "macro", "series_id").count() == 0
