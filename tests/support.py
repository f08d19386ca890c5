"""Test helpers, including naive reference implementations of the library's algorithms."""

import csv
from collections import Counter
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from arbortally import settings
from arbortally.filesystem import Location
from tests.awkward_data import TABLE_SCHEMAS

# Force the large-data code paths on small inputs: many input splits, no broadcast joins, salted keys.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES: -1,
    settings.ROWS_PER_TASK: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": 1500,
    "spark.sql.files.openCostInBytes": 100,
}
session_settings = settings.overridden


@contextmanager
def stopped_at_commit(commit_number, after=False):
    """Inject a failure just before (or after) the given table commit and assert the block raises."""
    create_empty = Location.create_empty
    commit_counter = count(1)

    def commit_or_fail(marker):
        should_fail = next(commit_counter) == commit_number
        if after or not should_fail:
            create_empty(marker)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(Location, "create_empty", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def collect_tuples(df):
    """Collect the DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df):
    return Counter(collect_tuples(df))


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_sql(result, sql, data_dir):
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert _arrow_multiset(actual) == _arrow_multiset(expected)


def _arrow_multiset(table):
    return Counter(zip(*[column.to_pylist() for column in table.columns], strict=True))


def write_files(directory, contents, encoding="utf-8"):
    """Write a {filename: text} mapping as files under `directory` and return the directory path."""
    for name, text in contents.items():
        path = Path(directory) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode(encoding))
    return str(directory)


def list_part_files(directory):
    return sorted(Path(directory).glob("part-*"))


def read_folder_text(directory):
    """Read and concatenate the part files in a report directory without using Spark."""
    return b"".join(path.read_bytes() for path in list_part_files(directory)).decode(
        "utf-8"
    )


def csv_fields(line):
    """Parse one line into fields with the standard library CSV reader."""
    return next(csv.reader([line])) or [""]


@cache
def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def may_be_within_edit_distance(a, b, max_distance):
    """Return whether the edit distance between `a` and `b` is at most `max_distance`.

    The prefilter is safe because one edit changes the length by at most one and the
    character set by at most two elements.
    """
    is_candidate = (
        abs(len(a) - len(b)) <= max_distance
        and len(set(a) ^ set(b)) <= 2 * max_distance
    )
    return is_candidate and edit_distance(a, b) <= max_distance


def find_connected_components(nodes, edges):
    """Return the connected components as a set of frozensets."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}


def group_nodes_by_label(labelled_nodes):
    """Group (node, label) pairs by label and return the node groups as a set of frozensets."""
    groups = {}
    for node, label in labelled_nodes:
        groups.setdefault(label, set()).add(node)
    return {frozenset(members) for members in groups.values()}
