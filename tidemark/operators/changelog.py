"""Changelogs: additions and retractions that describe a changing result.

A changelog row carries the payload columns plus ``is_add``.  Folding adds +1
per addition and -1 per retraction for each distinct payload (nulls equal to
nulls); the current table repeats each payload as often as its positive
multiplicity says.  A payload retracted more often than added is an error, and
the fold fails with a message naming it instead of producing a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running
from tidemark.session import checkpoint_root


def multiplicities(changelog: DataFrame, payload: Sequence[str]) -> DataFrame:
    sign = F.when(F.col("is_add"), 1).otherwise(-1)
    return changelog.groupBy(*payload).agg(F.sum(sign).cast("bigint").alias("_mult"))


def negative_payloads(changelog: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Payloads whose retractions exceed their additions (should be empty)."""
    return multiplicities(changelog, payload).where(F.col("_mult") < 0)


def fold_changelog(changelog: DataFrame, payload: Sequence[str]) -> DataFrame:
    """The table a changelog describes (a multiset of payload rows)."""
    mult = multiplicities(changelog, payload)
    checked = F.when(
        F.col("_mult") < 0,
        F.raise_error(F.concat(F.lit("changelog retracts more than it adds: "), F.to_json(F.struct(*payload)))),
    ).otherwise(F.col("_mult"))
    positive = mult.withColumn("_mult", checked).where(F.col("_mult") > 0)
    return positive.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mult")))).select(*payload)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changelog from one snapshot to another: ``old - new`` retracted, ``new - old`` added."""
    retract = old.exceptAll(new).withColumn("is_add", F.lit(False))
    add = new.exceptAll(old).withColumn("is_add", F.lit(True))
    return retract.unionByName(add).select("is_add", *old.columns)


@dataclass(frozen=True)
class OuterJoin:
    """``preserved`` OUTER JOIN ``other`` on ``key``, as changes in arrival order.

    Rows of both sides come in one table, where ``side_col`` names the side.
    ``preserved_cols``/``other_cols`` map output names to input columns.

    Event model: a preserved row arriving after rows of the other side with its
    key adds one joined row per such row; otherwise it adds a padded row.  Only
    preserved rows that arrive before the first other-side row of their key are
    ever padded, so only that first row retracts: it withdraws each padded row,
    then adds every pair with earlier preserved rows.  Later other-side rows only
    add pairs.  A null key never matches.

    ``seq`` is the global position of a change: the number of changes emitted by
    earlier arrivals (a distributed prefix sum over ``order``) plus its place
    within its own arrival (retractions first, then additions in the partner's
    arrival order).  ``order`` must not tie a preserved row with an other-side row.
    """

    key: str
    side_col: str
    preserved: str
    other: str
    preserved_cols: Sequence[tuple[str, str]]
    other_cols: Sequence[tuple[str, str]]
    order: Sequence[str]
    other_first: bool = True

    @property
    def payload(self) -> list[str]:
        p, o = ([out for out, _ in cols] for cols in (self.preserved_cols, self.other_cols))
        return o + p if self.other_first else p + o

    def placed(self, tagged: DataFrame, earlier: DataFrame | None = None, emitted: int = 0) -> DataFrame:
        """The rows that can cause changes, with what came before each.

        ``_co`` and ``_cp`` count earlier rows of the other and the preserved side with
        the same key, ``_emit`` is how many changes the row causes and ``_base`` how many earlier rows did.
        ``earlier`` are such rows of former batches, which caused ``emitted`` changes.
        """
        names = {*(src for _, src in (*self.preserved_cols, *self.other_cols)), self.key, self.side_col, *self.order}
        rows = tagged.select(*sorted(names))
        rows = rows.withColumn("_is_p", (F.col(self.side_col) == self.preserved).cast("int")).withColumn(
            "_is_o", (F.col(self.side_col) == self.other).cast("int")
        )
        keyed = running(
            rows.where(F.col(self.key).isNotNull()),
            list(self.order),
            {"_co": Agg("sum", "_is_o", inclusive=False), "_cp": Agg("sum", "_is_p", inclusive=False)},
            partition_by=[self.key],
        )
        if earlier is not None:
            known = earlier.groupBy(self.key).agg(F.sum("_is_o").alias("_bo"), F.sum("_is_p").alias("_bp"))
            keyed = keyed.join(known, self.key, "left").withColumns(
                {c: F.col(c) + F.coalesce(b, F.lit(0)) for c, b in (("_co", "_bo"), ("_cp", "_bp"))}
            )
        zero = F.lit(0).cast("bigint")
        unkeyed = rows.where(F.col(self.key).isNull()).withColumn("_co", zero).withColumn("_cp", zero)
        counted = keyed.select(*unkeyed.columns).unionByName(unkeyed)
        first_o = (F.col("_is_o") == 1) & (F.col("_co") == 0)
        changes = (
            F.when(F.col(self.key).isNull(), F.col("_is_p"))
            .when(F.col("_is_p") == 1, F.greatest(F.col("_co"), F.lit(1)))
            .when(first_o, 2 * F.col("_cp"))
            .otherwise(F.col("_cp"))
        )
        based = running(
            counted.withColumn("_emit", changes), [*self.order, "_co", "_cp"], {"_base": Agg("sum", "_emit", inclusive=False)}
        )
        return based.withColumn("_base", F.col("_base") + emitted)

    def changes(self, placed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """``seq``, ``is_add`` and the payload of every change that ``placed`` rows cause.

        ``placed`` is read several times, so it should be stored.
        """
        schema = {f.name: f.dataType for f in placed.schema}

        def side(rows: DataFrame, tag: str) -> DataFrame:
            flag, cols = ("_is_p", self.preserved_cols) if tag == "p" else ("_is_o", self.other_cols)
            return rows.where((F.col(flag) == 1) & (F.col(self.key).isNotNull() if tag == "o" else F.lit(True))).select(
                F.col(self.key).alias(f"_{tag}_key"),
                *[F.col(src).alias(out) for out, src in cols],
                F.struct(*self.order).alias(f"_{tag}_arr"),
                *[F.col(c).alias(f"_{tag}{c}") for c in ("_co", "_cp", "_base")],
            )

        nothing = {out: F.lit(None).cast(schema[src]) for out, src in self.other_cols}

        def shaped(frame: DataFrame, seq: Column, is_add: bool, padded: bool) -> DataFrame:
            values = [(nothing if padded else {}).get(n, F.col(n)).alias(n) for n in self.payload]
            return frame.select(seq.cast("bigint").alias("seq"), F.lit(is_add).alias("is_add"), *values)

        p, o = side(placed, "p"), side(placed, "o")
        same = F.col("_o_key") == F.col("_p_key")
        pairs = o.join(p, same)
        if earlier is not None:
            pairs = pairs.unionByName(o.join(side(earlier, "p"), same)).unionByName(side(earlier, "o").join(p, same))
        at_p = pairs.where(F.col("_o_arr") < F.col("_p_arr"))
        at_o = pairs.where(F.col("_o_arr") > F.col("_p_arr"))
        retracted = F.when(F.col("_o_co") == 0, F.col("_o_cp")).otherwise(0)
        return (
            shaped(p.where(F.col("_p_key").isNull() | (F.col("_p_co") == 0)), F.col("_p_base") + 1, True, True)
            .unionByName(shaped(at_p, F.col("_p_base") + F.col("_o_co") + 1, True, False))
            .unionByName(shaped(at_o, F.col("_o_base") + retracted + F.col("_p_cp") + 1, True, False))
            .unionByName(shaped(at_o.where(F.col("_o_co") == 0), F.col("_o_base") + F.col("_p_cp") + 1, False, True))
        )


def outer_join_changelog(tagged: DataFrame, join: OuterJoin) -> DataFrame:
    """All changes of ``join`` over the rows of both its sides."""
    checkpoint_root(tagged.sparkSession)
    return join.changes(join.placed(tagged).checkpoint(eager=True))
