"""Which items share a basket, and how often, however large a basket gets.

A basket of ``n`` items has ``n * (n - 1) / 2`` pairs, so the largest few can outweigh all others.
Three exact devices contain them:

* **Tiles.** An oversized basket is hashed into blocks, and every two blocks form a tile that goes
  to a task of its own. No task holds more than two blocks of one basket.
* **Pruning.** A pair that must occur ``m`` times has no item that is in fewer than ``m`` baskets.
* **Setting aside.** Such a pair also occurs outside any ``m - 1`` baskets. The largest ``m - 1``
  are therefore never expanded; they are only asked whether they hold the pairs found elsewhere.

Most pairs occur only once, so shuffling them to be counted would cost a row each. Instead, items
are numbered from the commonest on, and each is sent the smaller numbers of its baskets as arrays.
A pair thus travels as four bytes and is formed in the task that counts it. The tasks that send
pairs grow in number with them, like those that count them, so that neither kind has to spill.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import bit_mask
from tillmart.scale.joins import (
    KEY_ROWS,
    join_sparse,
    join_staged,
    key_row_count,
    lookup_join,
    staged_semi_join,
)
from tillmart.scale.ordering import top_rows_per_group, with_row_number
from tillmart.scale.partitions import (
    ROWS_PER_TASK,
    shuffle_partitions,
    summarize_by,
    tasks_for,
)
from tillmart.scale.staging import materialize

BLOCK_SIZE = 256
# Baskets that are set aside are remembered as the bits of one positive bigint per item.
MAX_SET_ASIDE = 63
# The commonest items have few different pairs among them, so those are combined before a shuffle.
COMMONEST_ITEMS = 256
PAIRS_PER_TASK = 2_000_000
# Up to this many items, their numbers are broadcast, and no member or pair is shuffled for them.
MAX_BROADCAST_ITEMS = 4_000_000


class Baskets:
    """Baskets given as distinct, non-null ``(basket, item)`` rows of any orderable types.

    ``members`` is read several times, so stage it if it is costly.
    """

    def __init__(self, members: DataFrame, block_size: int = BLOCK_SIZE) -> None:
        self.members = members
        self._block_size = block_size

    @cached_property
    def support(self) -> DataFrame:
        """``(item, support)``, staged: the number of baskets that hold each item."""
        return materialize(item_support(self.members))

    @cached_property
    def sizes(self) -> DataFrame:
        """The ``count`` of baskets per number of items, which is :data:`KEY_ROWS`; staged.

        An oversized ``basket`` has a row of its own. For all others that column is null.
        """
        each = self.members.groupBy("basket").agg(key_row_count())
        oversized = F.when(F.col(KEY_ROWS) > self._block_size, F.col("basket"))
        return materialize(each.groupBy(oversized.alias("basket"), KEY_ROWS).count())

    def largest(self, k: int) -> list:
        """The ids of up to ``k`` oversized baskets, largest first."""
        ranked = self._blocks.orderBy(F.desc(KEY_ROWS), "basket")
        return [row.basket for row in ranked.take(min(k, MAX_SET_ASIDE))]

    def by_number(self, items: DataFrame, known_few: bool = False) -> "NumberedBaskets":
        """Only these :func:`numbered` items, each replaced by its number.

        With ``known_few`` they are broadcast without being counted again.
        """
        numbers = items.select("item", "number", F.col("support").alias(KEY_ROWS))
        columns = "basket", F.col("number").alias("item")
        if known_few or _can_broadcast_items(items):
            members = self.members.join(F.broadcast(numbers), "item").select(*columns)
        else:
            members = join_staged(self.members, numbers, ["item"], spread_by=["basket"])
            members = materialize(members.select(*columns))
        return NumberedBaskets(members, self._block_size)

    def pairs(self) -> DataFrame:
        """A ``(basket, first, second)`` row, ``first < second``, for each pair in each basket."""
        return _generate_pairs(self.members, self._blocks, F.lit(True))

    def frequent_pairs(
        self, min_count: int, support: DataFrame | None = None
    ) -> DataFrame:
        """``(first, second, together)`` for all pairs that at least ``min_count`` baskets hold.

        The items' ``support`` may be known already.
        """
        pairs = self.supported_pairs(min_count, support=support)
        return pairs.select("first", "second", "together")

    def supported_pairs(
        self,
        min_count: int,
        min_share: Fraction = Fraction(0),
        support: DataFrame | None = None,
    ) -> DataFrame:
        """The :meth:`frequent_pairs` that are in ``min_share`` of their rarer item's baskets.

        Each also has its ``first_support`` and ``second_support``.
        """
        support = (self.support if support is None else support).select(
            "item", "support"
        )
        items = numbered(support.filter(F.col("support") >= min_count))
        are_few = _can_broadcast_items(items)
        common = self.by_number(items, are_few)
        names = items.select("number", "item", "support")
        names = F.broadcast(names) if are_few else names
        at_least, out_of = min_share.as_integer_ratio()
        in_order = F.col("one") < F.col("other")
        most = F.col("most")
        fewest = F.col("fewest")
        return (
            common.pair_counts(set_aside=common.largest(min_count - 1))
            .filter(F.col("together") >= min_count)
            .join(names.toDF("second", "other", "fewest"), "second")
            .filter(
                F.col("together") * out_of >= fewest * at_least
                if at_least
                else F.lit(True)
            )
            .join(names.toDF("first", "one", "most"), "first")
            .select(
                F.least("one", "other").alias("first"),
                F.greatest("one", "other").alias("second"),
                "together",
                F.when(in_order, most).otherwise(fewest).alias("first_support"),
                F.when(in_order, fewest).otherwise(most).alias("second_support"),
            )
        )

    def top_companions(self, k: int) -> DataFrame:
        """``(item, companion, together, companion_rank)`` for each item's first ``k`` companions.

        Ties go to the smallest companion. So a companion met only once can make a list only if it
        is among the ``k + 1`` smallest items of that basket, and no other such pair is formed.
        """

        def first_k(companions: DataFrame) -> DataFrame:
            order = [F.desc("together"), "companion"]
            return top_rows_per_group(companions, ["item"], order, k, "companion_rank")

        def smallest_items(members: DataFrame) -> DataFrame:
            placed = top_rows_per_group(members, ["basket"], ["item"], k + 1, "place")
            return placed.groupBy("basket").agg(
                F.collect_list("item").alias("smallest")
            )

        leaders = materialize(
            first_k(symmetrize_pairs(self.frequent_pairs(2), "item", "companion"))
        )
        full = leaders.filter(F.col("companion_rank") == k)
        short = self.support.join(full, "item", "left_anti").withColumnRenamed(
            "support", KEY_ROWS
        )
        seekers = materialize(
            join_sparse(self.members, materialize(short), ["item"], "left_semi")
        )
        visited = materialize(seekers.groupBy("basket").agg(key_row_count()))
        neighbours = staged_semi_join(self.members, visited, ["basket"])
        smallest = summarize_by(neighbours, "basket", smallest_items).join(
            visited, "basket"
        )
        met_once = (
            lookup_join(seekers, smallest, ["basket"], spread_by=["item"])
            .select(
                "item",
                F.explode("smallest").alias("companion"),
                F.lit(1).alias("together"),
            )
            .filter(F.col("item") != F.col("companion"))
        )
        return first_k(
            leaders.drop("companion_rank")
            .unionByName(met_once)
            .groupBy("item", "companion")
            .agg(F.max("together").alias("together"))
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        blocks = F.ceil(F.col(KEY_ROWS) / self._block_size).cast("int")
        oversized = self.sizes.filter(blocks > 1).drop("count")
        return oversized.withColumns({"new": blocks, "all": blocks})


class NumberedBaskets(Baskets):
    """Baskets whose items are the numbers that :func:`numbered` gave them."""

    def pair_counts(self, set_aside: Sequence = ()) -> DataFrame:
        """``(first, second, together)``: the exact number of baskets that hold each pair.

        Baskets in ``set_aside`` are counted, but a pair found nowhere else has no row.
        """
        if not set_aside:
            return self._counts(F.lit(True))
        is_aside = F.col("basket").isin(list(set_aside))
        position = F.array_position(F.lit(list(set_aside)), F.col("basket")) - 1
        memberships = materialize(
            self.members.filter(is_aside)
            .groupBy("item")
            .agg(F.bit_or(bit_mask(position)).alias("bits"))
        )
        memberships = (
            F.broadcast(memberships)
            if _can_broadcast_items(memberships)
            else memberships
        )
        shared = F.bit_count(F.col("first_bits").bitwiseAND(F.col("second_bits")))
        return (
            self._counts(~is_aside)
            .join(memberships.toDF("first", "first_bits"), "first", "left")
            .join(memberships.toDF("second", "second_bits"), "second", "left")
            .select(
                "first",
                "second",
                (F.col("together") + F.zeroifnull(shared)).alias("together"),
            )
        )

    def _counts(self, is_wanted_basket: Column) -> DataFrame:
        members = self.members.filter(is_wanted_basket)
        size = F.col(KEY_ROWS)
        amounts = (
            F.zeroifnull(F.sum(n * F.col("count")))
            for n in (size, size * (size - 1) / 2)
        )
        wanted = self.sizes.filter(F.col("basket").isNull() | is_wanted_basket)
        n_members, n_pairs = wanted.agg(*amounts).first()
        tasks = tasks_for(members, n_pairs, PAIRS_PER_TASK)
        senders = max(tasks, tasks_for(members, n_members, ROWS_PER_TASK))

        def counted(lists: DataFrame) -> DataFrame:
            return count_pairs(
                lists.select(F.explode("firsts").alias("first"), "second")
            )

        # Both kinds of list come from the same tiles, so the members are read and shuffled once.
        lists = _smaller_partners(
            _block_pairs(members, self._blocks, F.lit(True), senders)
        )
        commonest = lists.filter(F.col("second") <= COMMONEST_ITEMS)
        rarer = lists.filter(F.col("second") > COMMONEST_ITEMS)
        return counted(rarer.repartition(tasks, "second")).union(counted(commonest))


def numbered(support: DataFrame) -> DataFrame:
    """Add to each ``(item, support)`` row a ``number``, from 1 for the commonest; staged."""
    placed = with_row_number(support, [-F.col("support"), "item"], "number")
    return materialize(placed.withColumn("number", F.col("number").cast("int")))


def with_values(pairs: DataFrame, values: DataFrame, min_shelves: int) -> DataFrame:
    """Replace the numbers ``first`` and ``second`` by values, which no pair is shuffled with.

    ``values`` has ``(number, value)`` rows, numbered from 1 without gaps, and is dealt onto at
    least ``min_shelves`` shelves. The pairs of two shelves go to one task, which gets just those
    shelves as two arrays and finds each value by its position.
    """
    shelves = max(min_shelves, math.isqrt(shuffle_partitions(pairs)) + 1)

    def shelf(number: str) -> Column:
        return (F.col(number) - 1) % shelves

    in_order = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    copies = (
        values.groupBy(shelf("number").alias("own"))
        .agg(in_order.alias("_shelf"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
    )
    own = F.col("own")
    other = F.col("other")
    tasks = shelves**2
    placed = pairs.withColumn("_shelves", shelf("first") * shelves + shelf("second"))
    placed = placed.repartition(tasks, "_shelves")
    for end, both in (
        ("first", own * shelves + other),
        ("second", other * shelves + own),
    ):
        side = copies.select(both.alias("_shelves"), "_shelf").repartition(
            tasks, "_shelves"
        )
        value = F.col("_shelf")[F.floor((F.col(end) - 1) / shelves).cast("int")]
        placed = placed.join(side.hint("shuffle_hash"), "_shelves")
        placed = placed.withColumn(end, value).drop("_shelf")
    return placed.select(*pairs.columns)


def added_pairs(
    new: DataFrame, earlier: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """The :meth:`Baskets.pairs` that ``new`` members form with each other and with ``earlier``."""
    members = new.withColumn("is_new", F.lit(True))
    members = members.unionByName(earlier.withColumn("is_new", F.lit(False)))
    return _generate_pairs(
        members, _block_counts(members, F.col("is_new"), block_size), F.col("is_new")
    )


def item_support(members: DataFrame) -> DataFrame:
    """``(item, support)``: the number of baskets that hold each item."""
    return members.groupBy("item").agg(F.count("*").alias("support"))


def count_pairs(pairs: DataFrame) -> DataFrame:
    """``(first, second, together)``."""
    return pairs.groupBy("first", "second").agg(F.count("*").alias("together"))


def symmetrize_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Each ``(first, second)`` row once in each direction, its other columns unchanged."""
    directions = F.array(
        F.struct(F.col("first").alias(source), F.col("second").alias(target)),
        F.struct(F.col("second").alias(source), F.col("first").alias(target)),
    )
    return pairs.select(F.inline(directions), *pairs.drop("first", "second").columns)


def _can_broadcast_items(items: DataFrame) -> bool:
    """Whether a staged table with one row per item may be broadcast."""
    return items.count() <= MAX_BROADCAST_ITEMS


def _block_counts(members: DataFrame, is_new: Column, block_size: int) -> DataFrame:
    """For each basket that is not one block of new members: its new blocks, and all its blocks."""
    new, old = (
        F.ceil(F.count_if(which) / block_size).cast("int")
        for which in (is_new, ~is_new)
    )
    counts = members.groupBy("basket").agg(
        new.alias("new"), (new + old).alias("all"), key_row_count()
    )
    return materialize(counts.filter((F.col("new") != 1) | (F.col("all") != 1)))


def _block_pairs(
    members: DataFrame, blocks: DataFrame, is_new: Column, tasks: int
) -> DataFrame:
    """The items of every two blocks. New blocks are numbered first, and every tile has one."""
    new = F.coalesce("new", F.lit(1))
    every = F.coalesce("all", F.lit(1))
    block = F.when(is_new, F.pmod(F.hash("item"), new))
    block = block.otherwise(new + F.pmod(F.hash("item"), every - new))
    partner_blocks = F.when(is_new, every).otherwise(new)
    own, other = F.col("own"), F.col("other")
    tile = ["basket", "low", "high"]
    return (
        join_staged(members, blocks, ["basket"], "left", spread_by=["item"])
        .filter(new > 0)
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), partner_blocks - 1)))
        .select(
            "basket",
            "item",
            F.least(own, other).alias("low"),
            F.greatest(own, other).alias("high"),
            (own <= other).alias("is_low"),
        )
        .repartition(tasks, *tile)
        .groupBy(*tile)
        .agg(
            F.collect_list(F.when(F.col("is_low"), F.col("item"))).alias("lows"),
            F.collect_list(F.when(~F.col("is_low"), F.col("item"))).alias("highs"),
        )
    )


def _smaller_partners(tiles: DataFrame) -> DataFrame:
    """``(second, firsts)``: each item of each tile, with the smaller ones it pairs with there."""
    is_one_block = F.col("low") == F.col("high")
    index = F.col("index")
    second = F.col("second")
    # An item's place among all, less that in its own block, counts the other block's smaller items.
    in_lows, in_highs = (
        F.array_position(side, second).cast("int") for side in ("lows", "highs")
    )
    firsts = (
        F.when(is_one_block, F.slice("lows", 1, index))
        .when(in_lows > 0, F.slice("highs", 1, index + 1 - in_lows))
        .otherwise(F.slice("lows", 1, index + 1 - in_highs))
    )
    return (
        tiles.withColumns({side: F.sort_array(side) for side in ("lows", "highs")})
        .select(
            "*",
            F.posexplode(F.sort_array(F.concat("lows", "highs"))).alias(
                "index", "second"
            ),
        )
        .filter(index > 0)
        .select(second, firsts.alias("firsts"))
    )


def _generate_pairs(members: DataFrame, blocks: DataFrame, is_new: Column) -> DataFrame:
    """The pairs with a new member."""
    tiles = _block_pairs(members, blocks, is_new, shuffle_partitions(members))
    rest_of_block = F.slice("lows", F.col("index") + 2, F.size("lows"))
    partners = F.when(F.col("low") == F.col("high"), rest_of_block).otherwise(
        F.col("highs")
    )
    return (
        tiles.select("*", F.posexplode("lows").alias("index", "item"))
        .select("basket", "item", F.explode(partners).alias("partner"))
        .select(
            "basket",
            F.least("item", "partner").alias("first"),
            F.greatest("item", "partner").alias("second"),
        )
    )
