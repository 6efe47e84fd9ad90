"""Small corpus test tables, with extra columns that collide with operators' internal names."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

_ID, _TEXT = pa.int64(), pa.string()
COLUMNS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}
CONFLICTING_COLUMNS = """row key digest serial score size count held_out kept node names part shard rank range
    epoch n_replaced _salt dotted.name""".split()


def write_tables(data_dir, **tables):
    """Write each table's row tuples to Parquet, padding missing trailing values with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(COLUMNS[name] | dict.fromkeys(CONFLICTING_COLUMNS, _TEXT))
        records = [
            dict(zip(COLUMNS[name], row)) | dict.fromkeys(CONFLICTING_COLUMNS, "own")
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_same_rows(result, expected):
    """Assert that the leading columns of `result` match the expected rows, ignoring row order."""
    num_columns = len(expected[0]) if expected else 0
    assert Counter(tuple(row[:num_columns]) for row in result.collect()) == Counter(
        expected
    )
