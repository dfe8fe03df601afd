"""Parquet tables with atomic commits, safe to update from jobs that may be interrupted at any time.

Every write goes to a new *layer* directory and is committed by renaming a small manifest that lists
each layer's active month partitions. Readers never see a partial write, every read is a plain scan,
and files are never overwritten or deleted. A table supports one writer at a time.

::

    <root>/manifests/0000000002.json
    <root>/layers/layer=0000000002-<id>/local_month=2024-07/part-....parquet
"""

import json
import uuid
from collections.abc import Collection, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfold.functions.clock import format_month
from wayfold.scale.scratch import cached
from wayfold.scale.skew import repartition_by_day

# Tiered compaction: merge the layers of every 16 appends, then of every 256, and so on. Both the
# layer count and the write amplification grow only logarithmically.
FOLD_EVERY = 16

# Lookup keys are hashed into this many buckets, bounding the broadcast size for any number of keys.
_KEY_SLOTS = 2**22

_PARTITION_COLUMN = "local_month"
_DEFAULT_PARTITION = "none"

# Row sources in an upsert, highest precedence first.
_NEW, _REMOVED, _STORED = range(3)

# Maps each layer name to its month partitions, oldest layer first.
_Layers = dict[str, list[str]]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    layers: _Layers = field(default_factory=dict)
    batch_id: int | None = None


class StoredTable:
    """A table under ``root``, partitioned by the month of the date column ``filed_by``, if given.

    With ``keys`` it holds one row per key (null-safe) and supports :meth:`upsert`; the keys must
    determine the date. Without keys it supports :meth:`append`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        filed_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._keys = list(keys)
        self._filed_by = filed_by
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._version = len(self._list("manifests/*.json"))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def last_batch_id(self) -> int | None:
        """Return the batch ID of the latest commit, if one was recorded."""
        return self._manifest().batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._scan(self._manifest().layers)

    def read_days(
        self, days_df: DataFrame, keys: Sequence[str] = ("user_id", "local_date")
    ) -> DataFrame:
        """Read the rows whose ``keys`` occur in ``days_df``, scanning only the matching dates."""
        date_col = self._filed_by
        date_literal = F.concat(
            F.lit("DATE '"), F.col(date_col).cast("string"), F.lit("'")
        )
        # Safe to collect: these sets grow with the date range, not with the number of users.
        months, dates = days_df.agg(
            F.collect_set(self._month()), F.collect_set(date_literal)
        ).first()
        date_filter = (
            f"{date_col} IS NULL OR {date_col} IN ({', '.join(dates) or 'NULL'})"
        )
        df = self._scan(
            _split_layers_by_month(self._manifest().layers, months)[0]
        ).filter(date_filter)
        # Pre-filter by hash bucket to drop most non-matching rows before the exact join's shuffle.
        typed_keys = (F.col(key).cast(df.schema[key].dataType) for key in keys)
        bucket = F.pmod(F.xxhash64(*typed_keys), _KEY_SLOTS)
        buckets_df = F.broadcast(days_df.select(bucket.alias("_slot")).distinct())
        df = df.join(buckets_df, bucket == F.col("_slot"), "semi")
        return null_safe_filter_join(df, days_df.select(*keys).distinct(), keys, "semi")

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``."""
        self._commit(df, {}, None)

    def replace_with_first(
        self, df: DataFrame, order_by: Sequence[Column], day: Column, days_df: DataFrame
    ) -> None:
        """Replace the table contents with the first row per key by ``order_by``, in one shuffle.

        ``day`` and ``days_df`` go to :func:`repartition_by_day`. The keys must determine the day.
        """
        deduplicated_df = self._first_per_key(
            df, F.row_number(), order_by, day, days_df
        )
        self._commit(deduplicated_df, {}, None, laid_out=True)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch of rows. Replaying the latest batch replaces its earlier output."""
        manifest = self._manifest()
        if manifest.batch_id == batch_id:
            self._commit(df, dict(list(manifest.layers.items())[:-1]), batch_id)
        else:
            self._commit(df, self._fold(manifest), batch_id)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``, rewriting the affected partitions."""
        if not self.exists():
            return self._commit(df, {}, batch_id)
        with cached(df):
            changes_df = df.withColumn("_age", F.lit(_NEW))
            if removed is not None:
                changes_df = changes_df.unionByName(
                    removed.withColumn("_age", F.lit(_REMOVED)), True
                )
            months = changes_df.agg(F.collect_set(self._month())).first()[0]
            affected_layers, retained_layers = _split_layers_by_month(
                self._manifest().layers, months
            )
            existing_df = self._scan(affected_layers).withColumn("_age", F.lit(_STORED))
            combined_df = existing_df.unionByName(
                changes_df.select(*df.columns, "_age")
            )
            day = self._day_of_key()
            latest_df = self._first_per_key(
                combined_df, F.rank(), [F.col("_age")], day, combined_df.select(day)
            )
            merged_df = latest_df.filter(F.col("_age") != _REMOVED).drop("_age")
            self._commit(merged_df, retained_layers, batch_id, laid_out=True)

    def retired_folders(self) -> list[str]:
        """List unreferenced partition directories, for a retention job to delete between writes."""
        active_paths = tuple(_list_partition_paths(self._manifest().layers))
        paths = (
            status.getPath().toString()
            for status in self._list(f"layers/*/{_PARTITION_COLUMN}=*")
        )
        return [path for path in paths if not path.endswith(active_paths)]

    def _month(self) -> Column:
        month = format_month(self._filed_by or F.lit(None))
        return F.coalesce(month, F.lit(_DEFAULT_PARTITION))

    def _day_of_key(self) -> Column:
        """Return the row's date if it is part of the key, otherwise the first day of its month."""
        date = F.to_date(self._filed_by or F.lit(None))
        return date if self._filed_by in self._keys else F.trunc(date, "month")

    def _first_per_key(
        self,
        df: DataFrame,
        rank_expr: Column,
        order_by: Sequence[Column],
        day: Column,
        days_df: DataFrame,
    ) -> DataFrame:
        """Return the top-ranked rows per key, with the month column, partitioned for writing.

        A single shuffle by date range co-locates each key's rows and gives each task few months.
        """
        window_keys = [_PARTITION_COLUMN, *self._keys, "_task"]
        partitioned_df = repartition_by_day(df, day, self._keys, days_df).withColumn(
            _PARTITION_COLUMN, self._month()
        )
        ranked_df = partitioned_df.withColumn(
            "_rank", rank_expr.over(Window.partitionBy(window_keys).orderBy(*order_by))
        )
        return ranked_df.filter("_rank = 1").drop("_rank", "_task")

    def _scan(self, layers: _Layers) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored under {self._root}")
        reader = self._spark.read.schema(StructType.fromJson(self._manifest().schema))
        return reader.parquet(
            *(f"{self._root}/layers/{path}" for path in _list_partition_paths(layers))
        )

    def _fold(self, manifest: _Manifest) -> _Layers:
        """Compact any layers that are due and return all layers. The first is never rewritten."""
        n_writes = 1
        while manifest.version and manifest.version % (n_writes * FOLD_EVERY) == 0:
            n_writes *= FOLD_EVERY
        start_prefix = _layer_prefix(manifest.version - n_writes + 1)
        to_compact = {
            name: months
            for name, months in list(manifest.layers.items())[1:]
            if name >= start_prefix
        }
        if len(to_compact) < 2:
            return manifest.layers
        retained_layers = {
            name: months
            for name, months in manifest.layers.items()
            if name not in to_compact
        }
        return retained_layers | self._write_layer(
            self._scan(to_compact), manifest.version
        )

    def _commit(
        self,
        df: DataFrame,
        retained_layers: _Layers,
        batch_id: int | None,
        laid_out: bool = False,
    ) -> None:
        version = self._manifest().version + 1
        layers = retained_layers | self._write_layer(df, version, laid_out)
        self._publish(
            _Manifest(
                version, df.drop(_PARTITION_COLUMN).schema.jsonValue(), layers, batch_id
            )
        )

    def _write_layer(
        self, df: DataFrame, version: int, laid_out: bool = False
    ) -> _Layers:
        layer = _layer_prefix(version) + uuid.uuid4().hex
        if not laid_out:
            # Rebalancing avoids small files while still splitting a skewed month across tasks.
            rebalance_cols = [_PARTITION_COLUMN] if self._filed_by else self._keys
            df = df.withColumn(_PARTITION_COLUMN, self._month()).hint(
                "rebalance", *rebalance_cols
            )
        sorted_df = df.sortWithinPartitions(
            _PARTITION_COLUMN, self._filed_by or _PARTITION_COLUMN
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._root}/layers/{layer}"
        )
        statuses = self._list(f"layers/{layer}/{_PARTITION_COLUMN}=*")
        return {
            layer: [status.getPath().getName().partition("=")[2] for status in statuses]
        }

    def _list(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path(f"{self._root}/{pattern}")) or []

    def _manifest_path(self, version: int):
        return self._path(f"{self._root}/manifests/{version:010d}.json")

    def _manifest(self) -> _Manifest:
        while self._files.exists(self._manifest_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return _Manifest()
        with closing(self._files.open(self._manifest_path(self._version))) as stream:
            return _Manifest(**json.loads(stream.readAllBytes()))

    def _publish(self, manifest: _Manifest) -> None:
        temp_path = self._path(f"{self._root}/manifests/{uuid.uuid4().hex}.draft")
        final_path = self._manifest_path(manifest.version)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(json.dumps(asdict(manifest)).encode())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(f"Another writer changed {self._root} during this write")


def _layer_prefix(version: int) -> str:
    """Return the layer name prefix for a version. Prefixes sort in write order."""
    return f"layer={version:010d}-"


def _list_partition_paths(layers: _Layers) -> list[str]:
    return [
        f"{name}/{_PARTITION_COLUMN}={month}"
        for name, months in layers.items()
        for month in months
    ]


def _split_layers_by_month(
    layers: _Layers, months: Collection[str]
) -> tuple[_Layers, _Layers]:
    """Split the layers into the partitions that match ``months`` and those that do not."""
    matched, unmatched = {}, {}
    for name, layer_months in layers.items():
        for month in layer_months:
            (matched if month in months else unmatched).setdefault(name, []).append(
                month
            )
    return matched, unmatched


def null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe ``semi`` or ``anti`` join on key columns present on both sides."""
    right_df = right_df.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return left_df.join(
        right_df, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )
