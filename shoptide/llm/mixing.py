"""Mixing sources to target weights, by Pareto order sampling of whole documents.

1. A budget of words is shared among the sources by weight, up to a limit on repeats.
2. A source's share is divided among its documents by preference, as expected numbers of copies.
3. The whole part of that number is certain. Its fraction is the probability of one more copy.
4. Those further copies are a sample of fixed size: the documents whose random odds, divided by
   their odds of inclusion, are least (Rosén, "On sampling with probability proportional to size",
   1997).

A fixed number of documents is a steady number of words only if they are about equally long, so each
source is sampled in strata of similar lengths. Texts are never shuffled, and no task sorts much
more than the square root of a stratum.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shoptide.llm.columns import temp_column_name, with_lookup_value, word_count
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import OrderedWindow
from shoptide.sinks.tables import materialize

# Adds a ``weight`` to a table with a row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Lengths within a stratum differ by less than a tenth.
_STRATA_PER_DOUBLING = 8


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Weighting:
    """Weigh the sources by name, and any other by ``default``."""

    def weigh(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), own) for name, own in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return weigh


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Deal out the weights of ``pattern`` in turn, to the sources by code point with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        order = {"is_null": isnull("source"), "name": coalesce("source", lit(""))}
        numbered = (
            OrderedWindow.by(sources.withColumns(order), [], list(order))
            .with_number("turn")
            .rows
        )
        weight = lit(list(pattern))[(col("turn") - 1) % len(pattern)]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return weigh


def _compute_fill_levels(claims: DataFrame) -> DataFrame:
    """Per ``key``, the ``value`` at which ``least(value * weight, cap)`` adds up to ``budget``.

    Each pass shares out again what the claims at their cap cannot take, until none is above it.
    The level is infinite if the caps together do not exceed the budget.
    """
    claims = materialize(claims.filter("weight > 0"), "claims")
    filled = claims.withColumn("level", lit(0.0))
    capped_before = None
    while True:
        is_capped = expr("level * weight >= cap")
        left_over = F.max("budget") - F.sum(when(is_capped, col("cap")).otherwise(0))
        reshared = try_divide(left_over, F.sum(when(~is_capped, col("weight"))))
        level = when(F.sum("cap") <= F.max("budget"), float("inf")).otherwise(reshared)
        levels = filled.groupBy("key").agg(
            greatest(level, F.max("level")).alias("value"),
            F.min(when(~is_capped, expr("cap / weight"))).alias("next_cap"),
            count_if(is_capped).alias("capped"),
        )
        levels = materialize(levels, "levels")
        above, capped = levels.selectExpr(
            "count_if(value > next_cap)", "sum(capped)"
        ).first()
        if not above or capped == capped_before:
            return levels
        filled = with_lookup_value(claims, col("key"), levels, "level")
        capped_before = capped


def _compute_sample_sizes(candidates: DataFrame) -> DataFrame:
    """Per stratum, as ``key``: how many documents to ``take``, and the ``bins`` to rank them in.

    The size is the sum of the probabilities, rounded. The words gained or lost by that are made up
    for in the next shorter stratum, so a source's errors do not add up.
    """
    strata = candidates.groupBy("stratum").agg(
        count("*").alias("documents"),
        expr("sum(chance * size)").alias("words"),
        expr("sum(chance * size) / sum(chance)").alias("length"),
    )

    def settle(so_far: Column, own: Column) -> Column:
        owed = so_far["owed"] + own["words"]
        # Rounding twice keeps an exact half from being decided by the order of a sum.
        nearest = F.round(F.round(owed / own["length"], 4)).cast("bigint")
        take = greatest(lit(0), least(nearest, own["documents"]))
        return struct(
            (owed - take * own["length"]).alias("owed"),
            array_append(so_far["takes"], take).alias("takes"),
        )

    # A source has at most 8 strata for each of the 63 doublings of a length.
    longest_first = sort_array(collect_list(struct(*strata.columns)), asc=False)
    nothing = expr("struct(0D AS owed, CAST(array() AS array<bigint>) AS takes)")
    settled = (
        strata.groupBy("stratum.source_key")
        .agg(longest_first.alias("own"))
        .withColumn("take", aggregate("own", nothing, settle)["takes"])
        .select(inline(arrays_zip("own", "take")))
    )
    return settled.selectExpr(
        "own.stratum AS key", "struct(take, ceil(sqrt(own.documents)) AS bins) AS value"
    )


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Per stratum that takes any document, as ``key``: where its sample ends, as ``value``.

    That is the greatest ``rank`` taken, how many rows are ``tied`` at it, and how many of those are
    ``wanted``. Ranks are counted in bins, and only the distinct ranks of the last bin are sorted.
    """
    sizes = materialize(_compute_sample_sizes(candidates), "sample_sizes")
    binned = with_lookup_value(candidates, col("stratum"), sizes, "sample").selectExpr(
        "stratum",
        "rank",
        "sample.take",
        "floor(sample.bins * (1 - 1 / (1 + rank.odds))) AS bin",
    )
    counted = binned.groupBy("stratum", "take", "bin").count()
    before = F.sum("count").over(Window.partitionBy("stratum").orderBy("bin")) - col(
        "count"
    )
    place = struct("stratum", "bin")
    last_bins = counted.select(
        place.alias("key"), (col("take") - before).alias("value"), "count"
    ).filter("value BETWEEN 1 AND count")
    lower = F.sum("tied").over(Window.partitionBy("stratum").orderBy("rank")) - col(
        "tied"
    )
    return (
        with_lookup_value(binned, place, materialize(last_bins, "last_bins"), "wanted")
        .filter("wanted IS NOT NULL")
        .groupBy("stratum", "wanted", "rank")
        .agg(count("*").alias("tied"))
        .withColumn("wanted", col("wanted") - lower)
        .filter("wanted BETWEEN 1 AND tied")
        .selectExpr("stratum AS key", "struct(rank, tied, wanted) AS value")
    )


def _with_group_row_number(rows: DataFrame, group: Column, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 1 in any order, a large group over many tasks."""
    packed = rows.select(
        struct("*").alias("row"),
        group.alias("group"),
        monotonically_increasing_id().alias("place"),
    )
    numbered = OrderedWindow.by(
        materialize(packed, "ties"), ["group"], ["place"]
    ).with_number(name)
    return numbered.rows.select("row.*", name)


@dataclass(frozen=True)
class SourceMixer:
    """Mixes documents with a ``doc_id``, a ``source`` and a ``text``. Sizes are counted in words.

    weighting
        The sources' weights. A source whose weight is null or not positive is left out.
    total_share
        The size of the mix, relative to all documents together.
    most_copies
        How often a document may appear. What a source cannot supply goes to the others by weight.
    preference
        An expression over the documents, to which their expected copies within a source are in
        proportion. Where it is null or not positive, the document is left out. The default is the
        logarithm of the size, which favours whole articles a little over fragments.
    seed
        With each ``doc_id`` and text, the source of all randomness: reruns agree, however the rows
        are partitioned.

    A null source is a source of its own. A text that is null or has no word is never taken. Rows
    with the same ``doc_id``, null included, text and preference tie in rank; where a sample ends
    among them, only as many are taken as it has room for. An empty table gives an empty mix.
    """

    weighting: Weighting
    total_share: float = 1.0
    most_copies: int = 2
    preference: Column | None = None
    seed: int = 0

    def allocate(self, documents: DataFrame) -> DataFrame:
        """What the mix takes, without the texts.

        A row per document has ``doc_id``, ``source``, ``size``, the ``source_size`` and ``target``
        of its source, its ``copies``, and the words ``taken`` with them.
        """
        described = documents.select("doc_id", "source", self._describe().alias("own"))
        sized = materialize(described, "sizes")
        sources = self._targets(sized)
        copied = self._with_copies(sized, "own", *self._plan(sized, sources))
        totals = sources.selectExpr(
            "source_key AS key", "struct(source_size, target) AS value"
        )
        return (
            with_lookup_value(copied, col("own.source_key"), totals, "total")
            .select("doc_id", "source", "own.size", "total.*", "own.copies")
            .withColumn("taken", col("copies") * col("size"))
        )

    def mix(self, documents: DataFrame, copy_column: str | None = None) -> DataFrame:
        """Each document as often as the mix takes it. ``copy_column`` numbers its rows from 0."""
        sized = materialize(
            documents.select("source", self._describe().alias("own")), "sizes"
        )
        plan = self._plan(sized, self._targets(sized))
        name = temp_column_name()
        copied = self._with_copies(
            documents.withColumn(name, self._describe()), name, *plan
        )
        copies = col(name)["copies"]
        numbers = when(copies > 0, sequence(lit(0), copies.cast("int") - 1))
        return copied.withColumn(copy_column or name, explode(numbers)).drop(name)

    def _describe(self) -> Column:
        """All that the mix needs to know of a document, in a struct of numbers."""

        def of_size(size: Column) -> Column:
            given = (
                log1p(size)
                if self.preference is None
                else self.preference.cast("double")
            )
            is_wanted = (size > 0) & (given > 0) & (given < float("inf"))
            return struct(
                xxhash64(isnull("source"), "source").alias("source_key"),
                size.alias("size"),
                when(is_wanted, given).alias("preference"),
                xxhash64(lit(self.seed), "doc_id", "text").alias("random"),
            )

        # As the argument of a function, the words are counted only once.
        return transform(array(word_count("text")), of_size)[0]

    def _targets(self, sized: DataFrame) -> DataFrame:
        sizes = sized.groupBy(
            col("source").cast("string").alias("source"), "own.source_key"
        ).agg(F.sum("own.size").alias("source_size"))
        sources = materialize(sizes, "sources")
        budget = self.total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        cap = col("source_size") * self.most_copies
        claims = self.weighting(sources).withColumns(
            {"key": lit(0), "cap": cap, "budget": lit(budget)}
        )
        found = _compute_fill_levels(claims).first()
        share = least(col("weight") * (found["value"] if found else 0.0), "cap")
        target = when(col("weight") > 0, share).otherwise(0.0)
        return materialize(claims.withColumn("target", target), "targets")

    def _plan(
        self, sized: DataFrame, sources: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Each source's copies per unit of preference, and the last rank taken in each stratum."""
        words = sized.groupBy("own.source_key", "own.preference").agg(
            F.sum("own.size").alias("n")
        )
        claims = lookup_join(
            words, sources.select("source_key", "target"), ["source_key"]
        ).selectExpr(
            "source_key AS key",
            "preference * n AS weight",
            f"n * {self.most_copies} AS cap",
            "target AS budget",
        )
        # In single precision, a level does not show the order in which its sums were added.
        levels = _compute_fill_levels(claims).withColumn(
            "value", col("value").cast("float")
        )
        ranked = self._with_rank(sized, "own", levels).select("own.*")
        return levels, materialize(
            _compute_rank_cutoffs(ranked.filter("chance > 0")), "last_ranks"
        )

    def _with_rank(self, rows: DataFrame, name: str, levels: DataFrame) -> DataFrame:
        """Add to the struct ``name`` the ``certain`` copies, and what decides on one more."""
        own, level = col(name), temp_column_name()
        wanted = coalesce(col(level) * own["preference"], lit(0.0))
        expected = least(wanted, lit(float(self.most_copies)))
        chance = expected % 1
        uniform = (shiftrightunsigned(own["random"], 12) + 0.5) / 2.0**52
        odds = try_divide(uniform / (1 - uniform), chance / (1 - chance))
        source = own["source_key"].alias("source_key")
        lengths = floor(log2(own["size"]) * _STRATA_PER_DOUBLING).alias("lengths")
        ranked = struct(
            source,
            own["size"].alias("size"),
            floor(expected).alias("certain"),
            chance.alias("chance"),
            struct(source, lengths).alias("stratum"),
            struct(odds.alias("odds"), own["random"].alias("random")).alias("rank"),
        )
        leveled = with_lookup_value(rows, own["source_key"], levels, level)
        return leveled.withColumn(name, ranked).drop(level)

    def _with_copies(
        self, rows: DataFrame, name: str, levels: DataFrame, last_ranks: DataFrame
    ) -> DataFrame:
        """Add to the struct ``name`` the ``copies`` that the mix takes of each row."""
        last = temp_column_name()
        turn = temp_column_name()
        own, end = col(name), col(last)
        judged = with_lookup_value(
            self._with_rank(rows, name, levels), own["stratum"], last_ranks, last
        )
        queued = judged.withColumn(turn, lit(1))
        if not last_ranks.filter("value.wanted < value.tied").isEmpty():
            is_tied = own["rank"].eqNullSafe(end["rank"])
            tied = _with_group_row_number(judged.filter(is_tied), own["stratum"], turn)
            queued = queued.filter(~is_tied).union(tied)
        has_room = (own["rank"] <= end["rank"]) & (col(turn) <= end["wanted"])
        copies = own["certain"] + when((own["chance"] > 0) & has_room, 1).otherwise(0)
        return queued.withColumn(name, own.withField("copies", copies)).drop(last, turn)
