"""Tests for importing state from exported documents, using synthetic valid and invalid records."""

from datetime import datetime

import pytest

from dwellmap.plans.maintenance import import_documents
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    DEVICE_CLUSTERS,
    DEVICE_VECTORS,
)
from tests.compare import assert_rows_equal
from tests.helpers import upsert_rows, stopped_at_commit
from tests.samples import INF, NAN

UPDATED_AT = datetime(2019, 3, 10, 2, 30, 0, 123456)
UPDATED_AT_JSON = '"updatedAt":{"$date":"2019-03-10T02:30:00.123456Z"}'

VALID_DOCUMENTS = {
    DEVICE_VECTORS: {
        '{"_id":" a\\"é","vector":[1,-2.5e-300,null,{"$numberDouble":"-Infinity"}],"other":1}': [
            (' a"é', [1, -2.5e-300, None, -INF])
        ],
        '{"_id":"b","vector":null}': [("b", None)],
        '{"_id":"","vector":[]}': [("", [])],
    },
    DEVICE_CLUSTERS: {
        f'{{"_id":"a","cluster":3,{UPDATED_AT_JSON}}}': [("a", 3, UPDATED_AT)],
        '{"_id":"b","cluster":{"$numberInt":"4"},"updatedAt":{"$date":{"$numberLong":"-1000"}}}': [
            ("b", 4, datetime(1969, 12, 31, 23, 59, 59))
        ],
    },
    ARTICLE_STATS: {
        '{"_id":"k","tSpent":{"3":[{"$numberDouble":"NaN"},9007199254740993],"10":[6,1.0]}}': [
            ("k", 3, NAN, 2**53 + 1),
            ("k", 10, 6, 1),
        ],
    },
    ARTICLE_SCORES: {
        f'{{"_id":"k","tSpent":{{"03":1.5}},{UPDATED_AT_JSON}}}': [
            ("k", {"03": 1.5}, UPDATED_AT)
        ],
        f'{{"_id":"m","tSpent":{{}},{UPDATED_AT_JSON}}}': [("m", {}, UPDATED_AT)],
    },
}
INVALID_DOCUMENTS = {
    DEVICE_VECTORS: {
        '{"_id":"c","vector":[1': "malformed",
        '{"_id":"c","vector":[1]} junk': "malformed",
        '{"_id":"c"}': "bad_member",
        '{"_id":7,"vector":[1]}': "bad_member",
        '{"_id":"c","vector":["1"]}': "bad_member",
        '{"_id":"d","vector":[1]}': "repeated_id",
        '{"_id":"d","vector":[2]}': "repeated_id",
    },
    DEVICE_CLUSTERS: {
        f'{{"_id":"c","cluster":1.5,{UPDATED_AT_JSON}}}': "bad_member",
        f'{{"_id":"c","cluster":"1",{UPDATED_AT_JSON}}}': "bad_member",
        '{"_id":"c","cluster":1,"updatedAt":{"$date":"yesterday"}}': "bad_member",
    },
    ARTICLE_STATS: {
        '{"_id":"m","tSpent":{"x":[1,1]}}': "bad_member",
        '{"_id":"m","tSpent":{"1":[1]}}': "bad_member",
    },
    ARTICLE_SCORES: {f'{{"_id":"n","tSpent":[1],{UPDATED_AT_JSON}}}': "bad_member"},
}


@pytest.fixture
def exports(tmp_path) -> dict:
    paths = {table: tmp_path / f"{table.name}.json" for table in VALID_DOCUMENTS}
    for table, path in paths.items():
        path.write_text(
            "\n".join([*VALID_DOCUMENTS[table], "", *INVALID_DOCUMENTS[table]]),
            encoding="utf-8",
        )
    return {table: str(path) for table, path in paths.items()}


def test_import_is_idempotent_and_rejects_invalid_documents(exports, store):
    with stopped_at_commit(1):
        import_documents(exports, store)
    assert not store.latest().manifest
    import_documents(exports, store)
    run = import_documents(exports, store)
    for table, documents in VALID_DOCUMENTS.items():
        assert_rows_equal(
            store.read(table), [row for rows in documents.values() for row in rows]
        )
        rejects = run.output(f"{table.name}_rejects").select("raw_line", "fault")
        assert_rows_equal(rejects, INVALID_DOCUMENTS[table].items())
    expected_counts = {"imported": 3, "malformed": 2, "bad_member": 3, "repeated_id": 2}
    assert run.report[DEVICE_VECTORS.name] == expected_counts


def test_import_rejects_non_empty_store(exports, store):
    upsert_rows(store, DEVICE_VECTORS, [("a", [1])])
    with pytest.raises(ValueError, match="already in use"):
        import_documents(exports, store)
