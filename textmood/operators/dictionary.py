"""Dictionary lookups on token arrays that preserve one row per text."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from textmood.functions.literals import nested_literal
from textmood.operators.frames import broadcast_if_small
from textmood.sources.scratch import with_row_ids

INLINE_LIMIT_ROWS = 100_000


class TokenDictionary:
    """A lookup table of ``(key, entry)`` rows with unique, non-null string keys.

    A table of up to ``INLINE_LIMIT_ROWS`` rows is inlined in the query plan as a literal, so a
    lookup is a plain projection and the corpus is not shuffled. A larger one is joined to the
    exploded tokens, which are then regrouped in order. Both strategies give the same result.
    """

    def __init__(self, table: DataFrame, key: Column, entry: Column) -> None:
        self._table = table.select(key.alias("key"), entry.alias("entry"))

    def look_up(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with the entry for each of ``keys``, or null for unmatched keys."""
        buckets = self._buckets
        if buckets is None:
            return self._join(df, keys, output_col)
        maps, mask = buckets

        def get_entry(key: Column) -> Column:
            return get(maps, F.hash(key).bitwiseAND(mask))[key]

        return df.withColumn(output_col, transform(keys, get_entry))

    @cached_property
    def _buckets(self) -> tuple[Column, int] | None:
        """Hash-bucket the table into small maps, since a Spark map lookup is a linear scan."""
        rows = self._table.withColumn("hash", F.hash("key")).take(INLINE_LIMIT_ROWS + 1)
        if len(rows) > INLINE_LIMIT_ROWS:
            return None
        mask = 2 ** (len(rows) // 2).bit_length() - 1
        maps = [{} for _ in range(mask + 1)]
        for key, entry, key_hash in rows:
            bucket = maps[key_hash & mask]
            if key in bucket:
                raise _duplicate_key_error(key)
            bucket[key] = entry.asDict() if isinstance(entry, Row) else entry
        map_type = MapType(StringType(), self._table.schema["entry"].dataType)
        return (
            nested_literal([bucket or None for bucket in maps], ArrayType(map_type)),
            mask,
        )

    @cached_property
    def _join_side(self) -> DataFrame:
        duplicate = self._table.groupBy("key").count().filter(col("count") > 1).first()
        if duplicate:
            raise _duplicate_key_error(duplicate["key"])
        return broadcast_if_small(self._table)

    def _join(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Look up keys with a join, regrouping by row ID so duplicate, empty and null arrays cause no skew."""
        indexed = with_row_ids(df.withColumn("_keys", keys), "_row")
        ordered_entries = sort_array(collect_list(struct("pos", "entry")))["entry"]
        entries_by_row = (
            indexed.select("_row", posexplode("_keys").alias("pos", "key"))
            .join(self._join_side, "key", "left")
            .groupBy("_row")
            .agg(ordered_entries.alias(output_col))
        )
        default_entries = when(col("_keys").isNotNull(), array())
        joined = indexed.join(entries_by_row, "_row", "left")
        return joined.select(
            *df.columns, coalesce(output_col, default_entries).alias(output_col)
        )


def filter_keys_by_match(
    keys: Column | str, entries: Column | str, found: bool = True
) -> Column:
    """Return the matched keys of a lookup, or the unmatched keys if ``found`` is false, preserving order."""
    # Indexing `entries` inside a lambda would let Spark inline the lookup there, once per element.
    return array_compact(
        zip_with(
            keys, entries, lambda key, entry: when(entry.isNotNull() == found, key)
        )
    )


def _duplicate_key_error(key: str) -> ValueError:
    return ValueError(f"the dictionary lists {key!r} more than once")
