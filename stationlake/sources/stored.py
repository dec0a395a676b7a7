"""Restartable appends and merges on a plain Parquet folder.

Spark's own save modes cannot do this on Parquet: a repeated append doubles rows, and an overwrite
that stops half way loses them. A change is therefore written aside first, noted as pending, and
only then moved into the folder. Whoever opens the table next completes a pending change.

The folder stays readable by any Parquet reader, since all bookkeeping lies under `_changes`. So do
the files that a merge supersedes: nothing is ever deleted. A table has one writer at a time, and a
reader that lists it in the middle of a change may see old and new files together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    shiftright,
    struct,
    xxhash64,
)

from stationlake.joins import broadcast_if_small, fits_broadcast, rows_matching
from stationlake.schemas import TableSpec
from stationlake.session import folders_side_by_side, session_with_one_file_per_task
from stationlake.sources.files import Folder
from stationlake.sources.scratch import materialized

_PENDING_CHANGE_PATH = "_changes/pending.json"


def _load_marker_path(load_id: str) -> str:
    return f"_changes/loads/{quote(load_id, safe='')}.json"


def _new_staging_path() -> str:
    return f"_changes/{uuid.uuid4().hex}"


def _row_position_columns() -> list[Column]:
    """Return the columns locating a row: `_file`, 4,096-row `_block` and `_row` in that block."""
    row_index = col("_metadata.row_index")
    return [
        col("_metadata.file_path").alias("_file"),
        shiftright(row_index, 12).alias("_block"),
        (row_index % 4096).cast("int").alias("_row"),
    ]


@contextmanager
def _build_deletion_vectors(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a `_marks` bitmap per `_file` and `_block` of the rows whose `key` is in `updates`.

    Updates too large to broadcast are first matched on a hash of the key, which is much cheaper to
    shuffle. If few candidates remain, only those are compared on the full key, and their per-hash
    counts identify skewed keys without another scan.
    """
    positions_df, key_hash = stored.select(*key, *_row_position_columns()), xxhash64(
        *key
    )
    key_types_match = updates.select(*key).dtypes == stored.select(*key).dtypes
    hash_counts = None
    with ExitStack() as stack:
        if key_types_match and not fits_broadcast(updates):
            stored_hashes, update_hashes = (
                df.select(key_hash.alias("_hash")) for df in (positions_df, updates)
            )
            matched_hashes = (
                stored_hashes.join(update_hashes.hint("merge"), "_hash", "left_semi")
                .groupBy("_hash")
                .count()
            )
            matched_hashes = stack.enter_context(materialized(matched_hashes, "hashes"))
            if fits_broadcast(matched_hashes):
                hash_counts = matched_hashes
                positions_df, updates = (
                    df.join(
                        broadcast(matched_hashes), key_hash == col("_hash"), "left_semi"
                    )
                    for df in (positions_df, updates)
                )
        deletion_vectors = (
            rows_matching(positions_df, updates, key, hash_counts)
            .groupBy("_file", "_block", expr("_row div 64").alias("_word"))
            .agg(expr("bit_or(shiftleft(1L, _row % 64))").alias("_bits"))
            .groupBy("_file", "_block")
            .agg(
                map_from_entries(collect_list(struct("_word", "_bits"))).alias("_marks")
            )
        )
        yield stack.enter_context(materialized(deletion_vectors, "matches"))


def _apply_deletion_vectors(
    stored: DataFrame, deletion_vectors: DataFrame
) -> DataFrame:
    """Drop the rows of `stored` that are flagged in the output of `_build_deletion_vectors`."""
    joined_df = stored.select("*", *_row_position_columns()).join(
        deletion_vectors, ["_file", "_block"], "left"
    )
    deleted_bit = expr("getbit(try_element_at(_marks, _row div 64), _row % 64)")
    return joined_df.filter(~deleted_bit.eqNullSafe(1)).select(*stored.columns)


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call `write` on `df` and return the row count without a second pass."""
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


class StagedRows(NamedTuple):
    """Rows already written to a table's staging directory (`workspace`) in the table's layout."""

    path: str
    row_count: int


class _SupersededFiles(NamedTuple):
    """The URIs of the files a change replaces, and the number of rows retained from them."""

    files: Sequence[str] = ()
    kept_rows: int = 0


class StoredTable:
    """A Parquet directory opened for writing.

    Changes accept a `load_id` as an idempotency key. A change whose ID is already committed is
    skipped, so replaying a micro-batch or retrying a load is safe. Changes return the number of
    rows added.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._folder = Folder(spark, path)
        self._folder.create()
        self._complete_pending()

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(self.path)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        # `isEmpty` would read a batch from every file; `head` stops at the first non-empty one.
        return not self.read().select(lit(1)).head(1)

    def added_by(self, load_id: str) -> int | None:
        """Return the number of rows added by `load_id`, or None if it has not been committed."""
        marker_path = _load_marker_path(load_id)
        return (
            self._folder.read_json(marker_path)["added"]
            if self._folder.exists(marker_path)
            else None
        )

    def workspace(self) -> str:
        """Return a new staging path whose files can be moved into the table with a rename."""
        return f"{self._folder.path}/{_new_staging_path()}"

    def write_aside(self, df: DataFrame) -> StagedRows:
        """Write `df` to a staging directory without a shuffle. It must already be clustered."""
        staging_dir = _new_staging_path()
        row_count = self._write(self.spec.arrange(df), staging_dir)
        return StagedRows(f"{self._folder.path}/{staging_dir}", row_count)

    def leftovers(self) -> list[str]:
        """List the staging directories of past changes. No job reads their superseded files."""
        return [
            f"{self._folder.path}/_changes/{name}"
            for name in self._folder.subfolders("_changes")
            if name != "loads"
        ]

    def append(self, rows: DataFrame | StagedRows, load_id: str | None = None) -> int:
        """Append `rows` to the table."""
        return self._change(rows, load_id, lambda staging_dir: _SupersededFiles())

    def rewrite(self, rows: DataFrame | StagedRows, load_id: str | None = None) -> int:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        return self._change(
            rows,
            load_id,
            lambda staging_dir: _SupersededFiles(self.read().inputFiles()),
        )

    def replace(
        self,
        keys_df: DataFrame,
        rows: DataFrame | StagedRows,
        load_id: str | None = None,
    ) -> int:
        """Delete the rows that match `keys_df` on all of its columns, and insert `rows`."""
        return self._change(
            rows,
            load_id,
            lambda staging_dir: self._take_out(keys_df, keys_df.columns, staging_dir),
        )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows that match `keys_df` on all of its columns."""
        self.replace(keys_df, StagedRows(self.workspace(), row_count=0))

    def upsert(
        self,
        rows: DataFrame | StagedRows,
        key: Sequence[str],
        load_id: str | None = None,
    ) -> int:
        """Insert `rows`, replacing all stored rows with the same `key` (null-safe comparison)."""

        def supersede(staging_dir: str) -> _SupersededFiles:
            # Read the keys from the staged files so `rows` is computed only once.
            added_path = (
                rows.path
                if isinstance(rows, StagedRows)
                else f"{self.path}/{staging_dir}/added"
            )
            return self._take_out(self._scan(added_path), key, staging_dir)

        return self._change(rows, load_id, supersede)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        load_id: str,
    ) -> int:
        """Union `df` with the stored rows matching its keys, apply `combine`, and upsert."""
        if self.is_empty():
            return self.append(combine(df), load_id)
        with materialized(df, "changes") as updates:
            stored = rows_matching(self.read(), updates, key)
            return self.upsert(combine(stored.unionByName(updates)), key, load_id)

    def _scan(
        self,
        base_path: str,
        files: Sequence[str] = (),
        spark: SparkSession | None = None,
    ) -> DataFrame:
        reader = (
            (spark or self.spark)
            .read.schema(self.spec.schema)
            .option("basePath", base_path)
        )
        return reader.parquet(*(map(unquote, files) if files else [base_path]))

    def _names(self, uris: Sequence[str]) -> list[str]:
        """Convert the URIs of committed or staged data files to table-relative paths."""
        depth = len(self.spec.partitioned_by) + 1
        return ["/".join(unquote(uri).split("/")[-depth:]) for uri in uris]

    def _laid_out(self, df: DataFrame, row_count: int = 0) -> DataFrame:
        return self.spec.arrange(self.spec.cluster(df, row_count))

    def _write(self, df: DataFrame, subdir: str) -> int:
        options = {"partitionBy": list(self.spec.partitioned_by), "compression": "zstd"}
        with (
            folders_side_by_side(df.sparkSession)
            if options["partitionBy"]
            else nullcontext()
        ):
            return write_and_count(
                df,
                lambda observed_df: observed_df.write.parquet(
                    f"{self.path}/{subdir}", **options
                ),
            )

    def _take_out(
        self, updates: DataFrame, key: Sequence[str], staging_dir: str
    ) -> _SupersededFiles:
        """Find the files with rows matching `updates` on `key`, and stage their unmatched rows.

        The search scans only the key columns. Deletion vectors take one bit per row, so the full
        rows can be filtered with a broadcast join even after a large load.
        """
        if self.is_empty():
            return _SupersededFiles()
        with _build_deletion_vectors(self.read(), updates, key) as deletion_vectors:
            files = [
                row["_file"]
                for row in deletion_vectors.select("_file").distinct().collect()
            ]
            if not files:
                return _SupersededFiles()
            return _SupersededFiles(
                files,
                self._write(self._kept(files, deletion_vectors), f"{staging_dir}/kept"),
            )

    def _kept(self, files: Sequence[str], deletion_vectors: DataFrame) -> DataFrame:
        """Return the rows of `files` that are not marked as deleted, ready to be written.

        Small inputs are reclustered, which compacts small files. If the deletion vectors can be
        broadcast, large inputs are copied file by file, which preserves partitioning, key ranges
        and sort order without a shuffle or sort.
        """
        df = self._scan(self.path, files)
        if fits_broadcast(df):
            return self._laid_out(
                _apply_deletion_vectors(df, broadcast_if_small(deletion_vectors))
            )
        if not fits_broadcast(deletion_vectors):
            return self._laid_out(
                _apply_deletion_vectors(df, deletion_vectors), df.count()
            )
        per_file_df = self._scan(
            self.path, files, session_with_one_file_per_task(self.spark)
        )
        return _apply_deletion_vectors(per_file_df, broadcast(deletion_vectors))

    def _change(
        self,
        rows: DataFrame | StagedRows,
        load_id: str | None,
        supersede: Callable[[str], _SupersededFiles],
    ) -> int:
        """Stage `rows`, call `supersede` to get the files they replace, and commit the change."""
        load_id = load_id or uuid.uuid4().hex
        if self._folder.exists(_PENDING_CHANGE_PATH):
            raise RuntimeError(
                f"{self.path} has an unfinished change; open the table again"
            )
        if (row_count := self.added_by(load_id)) is not None:
            return row_count

        staging_dir = _new_staging_path()
        if isinstance(rows, StagedRows):
            added_dir = rows.path.removeprefix(f"{self._folder.path}/")
            row_count = rows.row_count
        else:
            added_dir = f"{staging_dir}/added"
            row_count = self._write(self._laid_out(rows), added_dir)
        superseded_files, retained_count = supersede(staging_dir)
        change = {
            "load_id": load_id,
            "aside": staging_dir,
            "added": row_count,
            # Spark writes a file even for an empty DataFrame; leave such files in staging.
            "incoming": [added_dir] * bool(row_count)
            + [f"{staging_dir}/kept"] * bool(retained_count),
            "superseded": self._names(superseded_files),
        }
        self._folder.write_json(_PENDING_CHANGE_PATH, change)
        self._complete_pending()
        return row_count

    def _complete_pending(self) -> None:
        """Commit the pending change, if any.

        New files are moved in before old ones are moved out, so an interruption never loses rows.
        """
        folder = self._folder
        if not folder.exists(_PENDING_CHANGE_PATH):
            return
        change = folder.read_json(_PENDING_CHANGE_PATH)
        staging_dir = change["aside"]
        for incoming_dir in change["incoming"]:
            paths = self._names(self._scan(f"{self.path}/{incoming_dir}").inputFiles())
            folder.move_all({f"{incoming_dir}/{path}": path for path in paths})
        superseded_paths = filter(folder.exists, change["superseded"])
        folder.move_all(
            {path: f"{staging_dir}/superseded/{path}" for path in superseded_paths}
        )
        folder.move(_PENDING_CHANGE_PATH, _load_marker_path(change["load_id"]))
