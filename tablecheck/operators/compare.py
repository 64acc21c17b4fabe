"""Cell-by-cell comparison of a source table and a target table.

Two modes:

* **Null-safe** (default).  Rows common to both bags cancel first (each common
  copy once).  The remaining rows of a key are paired in order: each side's rows
  sorted by the non-key columns ascending, NULLs first, and the i-th source row
  pairs with the i-th target row.  A pair fails in every column whose values
  differ (NULL equals NULL); an unpaired row fails in every non-key column.
  Keys match null-safely.
* **Strict**.  The classic key join: rows pair when their keys are equal and not
  NULL (all m x n pairs of a key), other rows stand alone, and a cell fails
  unless both values are non-NULL and equal.  Strict counts are computed from
  per-key and per-value tallies, never by forming the m x n pairs, and are all
  zero when the two tables are equal bags.

Columns match by name ignoring case, and values of different types compare by
value: text that reads as the other side's type counts as that value, and other
text equals nothing (see :mod:`tablecheck.functions.cells`).  When the compared columns are inferred,
a column found on one side only is reported as failing in every row of that
side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.align import fresh_name, resolve_columns
from tablecheck.functions.cells import comparable, kind_of
from tablecheck.functions.text import as_text, comparable_text
from tablecheck.operators.ranking import rank_within_groups
from tablecheck.operators.setops import expand_copies, signed_counts
from tablecheck.session import checkpoint_root

PASS, FAIL = "PASS", "FAIL"


def status_of(count: Column) -> Column:
    """'PASS' exactly when the count is zero."""
    return F.when(count == 0, F.lit(PASS)).otherwise(F.lit(FAIL))


def align_pair(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    """Select keys and values from both sides under the source's spelling.

    Names match ignoring case.  Without ``values``, every non-key column the two
    sides share is compared.  Each column is brought to a form in which its two
    sides compare by value, so both sides end with identical schemas.
    """
    src_keys = resolve_columns(source, keys)
    if values is None:
        target_lower = {c.lower() for c in target.columns}
        key_lower = {k.lower() for k in src_keys}
        values = [c for c in source.columns if c.lower() not in key_lower and c.lower() in target_lower]
    src_values = resolve_columns(source, values)
    names = src_keys + src_values
    tgt_names = resolve_columns(target, names)
    src_types = {f.name: f.dataType for f in source.schema.fields}
    tgt_types = {f.name: f.dataType for f in target.schema.fields}
    src_cols, tgt_cols = [], []
    for name, tname in zip(names, tgt_names):
        own, other = src_types[name], tgt_types[tname]
        src_cols.append(comparable(F.col(f"`{name}`"), own, other).alias(name))
        tgt_cols.append(comparable(F.col(f"`{tname}`"), other, own).alias(name))
    return source.select(*src_cols), target.select(*tgt_cols), src_keys, src_values


@dataclass
class Comparison:
    """A source/target pair aligned for comparison on ``keys``."""

    source: DataFrame
    target: DataFrame
    keys: list[str]
    values: list[str]
    _types: dict[str, T.DataType] = field(init=False, repr=False)

    @classmethod
    def of(cls, source: DataFrame, target: DataFrame, keys: Sequence[str], values: Sequence[str] | None = None) -> Comparison:
        """Align the two sides; without ``values``, columns on one side only are
        remembered and reported as failing by :meth:`counts`."""
        src, tgt, k, v = align_pair(source, target, keys, values)
        comparison = cls(src, tgt, k, v)
        if values is None:
            shared = {c.lower() for c in k + v}
            comparison.one_sided = [(c, source) for c in source.columns if c.lower() not in shared] + [
                (c, target) for c in target.columns if c.lower() not in shared]
        return comparison

    def __post_init__(self) -> None:
        self._types = {f.name: f.dataType for f in self.source.schema.fields}
        taken = self.keys + self.values
        self._w = fresh_name(taken, "weight")
        self._k = fresh_name(taken, "key")
        self._diff: DataFrame | None = None
        self._paired: DataFrame | None = None
        self.one_sided: list[tuple[str, DataFrame]] = []

    def _shown(self, col: Column, name: str) -> Column:
        """A key or value as reports show it: with its own type where both sides have one."""
        return as_text(col, self._types[name]) if kind_of(self._types[name]) else col

    # -- whole-row difference -------------------------------------------------
    def row_difference(self) -> DataFrame:
        """Distinct rows whose copies differ, with ``weight`` = source - target copies.

        Computed once per comparison and checkpointed to the session's
        checkpoint directory: every result (verdict, pairing, cells, strict
        gate) reads the stored difference instead of re-aggregating both
        tables, and the stored copy survives the loss of executors.
        """
        if self._diff is None:
            checkpoint_root(self.source.sparkSession)
            diff = signed_counts(self.source, self.target, self.keys + self.values, self._w)
            self._diff = diff.checkpoint(eager=True)
        return self._diff

    def difference_size(self) -> DataFrame:
        """One row, one column ``failed_count``: rows left after common copies cancel."""
        diff = self.row_difference()
        return diff.agg(F.coalesce(F.sum(F.abs(F.col(self._w))), F.lit(0)).cast("long").alias("failed_count"))

    # -- null-safe pairing ----------------------------------------------------
    def paired(self) -> DataFrame:
        """Full pairing of the leftover rows.

        Columns: ``key`` struct, ``s_here``/``t_here`` booleans and ``s_<i>``,
        ``t_<i>`` for the i-th value column.  Built once per comparison, so
        counts and cells taken in one job share the same pairing stages.
        """
        if self._paired is not None:
            return self._paired
        side, count, start, copy, rank = (fresh_name(self.keys + self.values, n) for n in ("side", "count", "start", "copy", "rank"))
        diff = self.row_difference()
        tagged = diff.select(
            *[F.col(f"`{c}`") for c in self.keys + self.values],
            F.when(F.col(self._w) > 0, F.lit("s")).otherwise(F.lit("t")).alias(side),
            F.abs(F.col(self._w)).alias(count),
            F.struct(*[F.col(f"`{k}`") for k in self.keys]).alias(self._k),
        )
        ranked = rank_within_groups(tagged, [side, self._k], [F.col(f"`{v}`") for v in self.values], count, start)
        copies = expand_copies(ranked, count, copy).withColumn(rank, F.col(start) + F.col(copy))

        # A (key, rank) holds at most one source and one target copy, so one
        # aggregation pairs them: no self-join, and the ranking runs once.
        def side_values(tag: str) -> Column:
            values = F.struct(*[F.col(f"`{v}`").alias(f"v{i}") for i, v in enumerate(self.values)])
            return F.max(F.when(F.col(side) == tag, values)).alias(tag)

        joined = copies.groupBy(self._k, rank).agg(side_values("s"), side_values("t"))
        self._paired = joined.select(
            F.col(self._k).alias("key"),
            F.col("s").isNotNull().alias("s_here"),
            F.col("t").isNotNull().alias("t_here"),
            *[F.col("s").getField(f"v{i}").alias(f"s_{i}") for i in range(len(self.values))],
            *[F.col("t").getField(f"v{i}").alias(f"t_{i}") for i in range(len(self.values))],
        )
        return self._paired

    def _differs(self, i: int) -> Column:
        both = F.col("s_here") & F.col("t_here")
        return F.when(both, ~F.col(f"s_{i}").eqNullSafe(F.col(f"t_{i}"))).otherwise(F.lit(True))

    def cells(self) -> DataFrame:
        """Every failing cell: keys, column_name, source_value, target_value, kind."""
        pairs = self.paired()
        kind = (
            F.when(F.col("s_here") & F.col("t_here"), F.lit("changed"))
            .when(F.col("s_here"), F.lit("only_in_source"))
            .otherwise(F.lit("only_in_target"))
        )
        cells = F.array(*[
            F.struct(
                F.lit(v).alias("column_name"),
                as_text(F.col(f"s_{i}"), self._types[v]).alias("source_value"),
                as_text(F.col(f"t_{i}"), self._types[v]).alias("target_value"),
                self._differs(i).alias("failed"),
            )
            for i, v in enumerate(self.values)
        ])
        exploded = pairs.select(
            *[self._shown(F.col("key").getField(k), k).alias(k) for k in self.keys],
            kind.alias("kind"),
            F.inline(F.filter(cells, lambda c: c["failed"])),
        )
        return exploded.select(*[F.col(f"`{k}`") for k in self.keys], "column_name", "source_value", "target_value", "kind")

    def counts(self) -> DataFrame:
        """Per-column failure counts plus the verdict row (column_name NULL).

        Columns: column_name, failed_count, status.  The verdict's count is the
        number of rows left after common copies cancel.  Columns on one side
        only (when inferred) add a row counting every row of that side.
        """
        pairs = self.paired()
        wide = pairs.agg(*[F.count_if(self._differs(i)).cast("long").alias(f"c{i}") for i in range(len(self.values))])
        per_column = _long_rows(wide, [(v, f"c{i}") for i, v in enumerate(self.values)])
        verdict = self.difference_size().select(F.lit(None).cast("string").alias("column_name"), "failed_count")
        both = verdict.unionByName(per_column)
        for name, side in self.one_sided:
            # Every row of the side holding the column has no counterpart cell.
            rows = side.agg(F.count(F.lit(1)).cast("long").alias("failed_count"))
            both = both.unionByName(rows.select(F.lit(name).alias("column_name"), "failed_count"))
        return both.select("column_name", "failed_count", status_of(F.col("failed_count")).alias("status"))

    def counts_by(self, group: str) -> DataFrame:
        """:meth:`counts` for each value of the key column ``group``, zeros included.

        As ``group`` is part of the key, rows of different groups never pair.
        Columns: ``group``, column_name, failed_count, status.
        """
        names = [(None, "verdict")] + [(v, f"c{i}") for i, v in enumerate(self.values)]
        here, none = F.col(f"`{group}`"), F.lit(0).cast("long")
        seen = self.source.select(here).unionByName(self.target.select(here)).distinct()
        parts = [
            seen.select(here, *[none.alias(c) for _, c in names]),
            self.row_difference().select(here, F.abs(F.col(self._w)).cast("long").alias("verdict"), *[none.alias(c) for _, c in names[1:]]),
            self.paired().select(F.col("key").getField(group).alias(group), none.alias("verdict"),
                                 *[self._differs(i).cast("long").alias(c) for i, (_, c) in enumerate(names[1:])]),
        ]
        wide = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(here).agg(*[F.sum(c).alias(c) for _, c in names])
        return wide.select(here, F.inline(_count_entries(names))).select(
            self._shown(here, group).alias(group), "column_name", "failed_count", status_of(F.col("failed_count")).alias("status"))

    # -- strict mode ----------------------------------------------------------
    def _gate(self, df: DataFrame) -> DataFrame:
        """Keep ``df``'s rows only when the two tables differ as bags."""
        flag = fresh_name(df.columns, "gate")
        differs = self.row_difference().limit(1).select(F.lit(1).alias(flag))
        return df.withColumn(flag, F.lit(1)).join(F.broadcast(differs), on=flag, how="left_semi").drop(flag)

    def _long_values(self, df: DataFrame, side_tag: str, side: str) -> DataFrame:
        """(key, column_name, value text, side) for every non-key cell."""
        entries = F.array(*[
            F.struct(F.lit(v).alias("column_name"), comparable_text(F.col(f"`{v}`"), self._types[v]).alias("value"))
            for v in self.values
        ])
        return df.select(
            F.struct(*[F.col(f"`{k}`") for k in self.keys]).alias(self._k),
            F.lit(side_tag).alias(side),
            F.inline(entries),
        )

    def strict_counts(self) -> DataFrame:
        """Per-column strict failure counts plus the verdict row.

        One pass over each table: cells are unpivoted to (key, column, value)
        and tallied per side; per (key, column) the m source and n target rows
        give m x n pairs, of which those with equal non-NULL values pass.  A key
        with a NULL part, or present on one side only, leaves m + n lone rows.
        """
        side = fresh_name(self.keys + self.values, "side")
        cells = self._long_values(self.source, "s", side).unionByName(self._long_values(self.target, "t", side))
        tallies = cells.groupBy(self._k, "column_name", "value").agg(
            F.count_if(F.col(side) == "s").cast("decimal(38,0)").alias("ms"),
            F.count_if(F.col(side) == "t").cast("decimal(38,0)").alias("nt"),
        )
        per_key = tallies.groupBy(self._k, "column_name").agg(
            F.sum("ms").alias("m"), F.sum("nt").alias("n"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("ms") * F.col("nt"))), F.lit(0)).alias("equal"),
        )
        key_has_null = F.lit(False)
        for k in self.keys:
            key_has_null = key_has_null | F.col(self._k).getField(k).isNull()
        paired = (~key_has_null) & (F.col("m") > 0) & (F.col("n") > 0)
        failing = F.when(paired, F.col("m") * F.col("n") - F.col("equal")).otherwise(F.col("m") + F.col("n"))
        per_column = per_key.groupBy("column_name").agg(F.sum(failing).cast("decimal(38,0)").alias("raw"))

        diff = self.difference_size()
        parts = per_column.select("column_name", "raw").unionByName(
            diff.select(F.lit(None).cast("string").alias("column_name"), F.col("failed_count").cast("decimal(38,0)").alias("raw")))
        differs = F.coalesce(F.max(F.when(F.col("column_name").isNull(), F.col("raw"))), F.lit(0)) > 0

        def raw_of(column: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("column_name") == column, F.col("raw"))), F.lit(0))

        wide = parts.agg(
            F.coalesce(F.max(F.when(F.col("column_name").isNull(), F.col("raw"))), F.lit(0)).cast("long").alias("verdict"),
            *[F.when(differs, raw_of(v)).otherwise(F.lit(0)).cast("long").alias(f"c{i}") for i, v in enumerate(self.values)],
        )
        rows = _long_rows(wide, [(None, "verdict")] + [(v, f"c{i}") for i, v in enumerate(self.values)])
        return rows.select("column_name", "failed_count", status_of(F.col("failed_count")).alias("status"))

    def strict_cells(self) -> DataFrame:
        """Failing cells of strict mode: keys, column_name, source_value, target_value.

        One row per failing (source row, target row) pair of a key and per lone
        row.  Both tables are read once into their distinct rows with the copies
        of each side (stored, as the bag verdict and the pairing read them).
        Distinct rows pair whole, by key.  Two of them differ in some column, so
        each pair gives a failing cell, apart from those of a row with itself;
        repeated rows become copies only at the end.  The joins are of kinds
        that adaptive execution can split when a key is hot or NULL.  Nothing is
        output when the tables are equal as bags.
        """
        rows, texts, in_source = self._rows_of_both()
        keys = [f"k_{i}" for i in range(len(self.keys))]

        def side(tag: str, copies: Column) -> DataFrame:
            return rows.where(copies > 0).select(
                *[F.col(f"`{k}`").alias(name) for k, name in zip(self.keys, keys)],
                *[F.col(f"`{texts.get(v, v)}`").alias(f"{tag}_{i}") for i, v in enumerate(self.values)],
                copies.alias(f"{tag}_copies"), (F.col(in_source) > 0).alias("in_source"))

        source = side("s", F.col(in_source)).drop("in_source")
        target = side("t", F.col(in_source) - F.col(self._w))
        pairs = source.join(target.drop("in_source"), on=keys, how="left")
        # A row that the source holds too has a partner there, unless its key has a NULL part.
        key_has_null = reduce(or_, [F.col(k).isNull() for k in keys])
        lone = target.where(key_has_null | ~F.col("in_source")).drop("in_source").join(source, on=keys, how="left_anti")

        def entry(i: int, v: str) -> Column:
            s, t = (F.col(f"{tag}_{i}") if v in texts else self._texts(F.col(f"{tag}_{i}"), v) for tag in "st")
            return F.struct(F.lit(v).alias("column_name"), s["shown"].alias("source_value"), t["shown"].alias("target_value"),
                            F.coalesce(s["compared"] != t["compared"], F.lit(True)).alias("failed"))

        failing = F.filter(F.array(*[entry(i, v) for i, v in enumerate(self.values)]), lambda cell: cell["failed"])
        copies = F.coalesce("s_copies", F.lit(1)) * F.coalesce("t_copies", F.lit(1))
        counted = pairs.unionByName(lone, allowMissingColumns=True).select(*keys, copies.alias("copies"), F.inline(failing))
        result = expand_copies(counted, "copies").select(
            *[self._shown(F.col(name), k).alias(k) for k, name in zip(self.keys, keys)], "column_name", "source_value", "target_value")
        return self._gate(result)

    def _texts(self, col: Column, name: str) -> Column:
        """A cell of column ``name`` as the text that strict mode compares and the text it reports."""
        return F.struct(comparable_text(col, self._types[name]).alias("compared"), as_text(col, self._types[name]).alias("shown"))

    def _rows_of_both(self) -> tuple[DataFrame, dict[str, str], str]:
        """Distinct rows of both tables, stored: keys, values, ``weight`` and the copies in the source.

        Grouping makes one value of 0.0 and -0.0, also inside nested values, while their
        texts differ.  Such columns carry their texts along; the second result maps them to
        these.  The third is the name of the column with the source's copies.
        """
        columns = self.keys + self.values
        merged = (T.FloatType, T.DoubleType, T.StructType, T.ArrayType, T.MapType)
        texts = {v: fresh_name(columns, "text") for v in self.values if isinstance(self._types[v], merged)}
        in_source = fresh_name(columns, "copies")
        with_texts = [df.select("*", *[self._texts(F.col(f"`{v}`"), v).alias(text) for v, text in texts.items()])
                      for df in (self.source, self.target)]
        checkpoint_root(self.source.sparkSession)
        rows = signed_counts(*with_texts, [*columns, *texts.values()], self._w, in_source).checkpoint(eager=True)
        if self._diff is None:
            differing = rows.where(F.col(self._w) != 0).select(*columns, self._w)
            if texts:
                differing = differing.groupBy(*columns).agg(F.sum(self._w).alias(self._w)).where(F.col(self._w) != 0)
            self._diff = differing
        return rows, texts, in_source

    # -- explanations ---------------------------------------------------------
    def rekeyed_rows(self) -> DataFrame:
        """Pairs of a source-only row and a target-only row with equal values but different keys.

        Each copy pairs with every matching copy on the other side.  Columns:
        ``source_<key>``, ``target_<key>`` for each key, then the shared values.
        """
        diff = self.row_difference()
        vals = fresh_name(self.keys + self.values, "values")
        struct_vals = F.struct(*[F.col(f"`{v}`") for v in self.values]).alias(vals)
        key_struct = F.struct(*[F.col(f"`{k}`") for k in self.keys])
        src = diff.where(F.col(self._w) > 0).select(struct_vals, key_struct.alias("sk"), F.col(self._w).alias("ns"))
        tgt = diff.where(F.col(self._w) < 0).select(struct_vals, key_struct.alias("tk"), (-F.col(self._w)).alias("nt"))
        joined = src.join(tgt, on=vals, how="inner").where(~(F.col("sk") == F.col("tk")))
        joined = joined.withColumn("copies", F.col("ns") * F.col("nt"))
        return expand_copies(joined, "copies").select(
            *[self._shown(F.col("sk").getField(k), k).alias(f"source_{k}") for k in self.keys],
            *[self._shown(F.col("tk").getField(k), k).alias(f"target_{k}") for k in self.keys],
            *[self._shown(F.col(vals).getField(v), v).alias(v) for v in self.values],
        )


def _long_rows(wide: DataFrame, columns: list[tuple[str | None, str]]) -> DataFrame:
    """Turn a one-row frame of counts into (column_name, failed_count) rows."""
    return wide.select(F.inline(_count_entries(columns)))


def _count_entries(columns: list[tuple[str | None, str]]) -> Column:
    return F.array(*[
        F.struct(F.lit(name).cast("string").alias("column_name"), F.col(col).cast("long").alias("failed_count"))
        for name, col in columns
    ])


def sample_cells(cells: DataFrame, order: Sequence[str], per_column: int = 5) -> DataFrame:
    """The first ``per_column`` failing cells of each column, with their rank.

    Rows are ordered by ``order`` ascending with NULLs first.  Spark applies the
    limit per partition before the shuffle, so each task sends at most
    ``per_column`` rows per column.
    """
    window = Window.partitionBy("column_name").orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
    ranked = cells.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= per_column)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def column_pair_status(df: DataFrame, left: str, right: str) -> Column:
    """'PASS' when both columns are non-NULL and equal, else 'FAIL'."""
    l, r = F.col(f"`{left}`"), F.col(f"`{right}`")
    return F.when(l.isNotNull() & r.isNotNull() & (l == r), F.lit(PASS)).otherwise(F.lit(FAIL))
