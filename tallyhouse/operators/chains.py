"""Traverse linked lists, such as the cursors of a paginated API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.storage.scratch import materialize, materialize_and_count

MAX_SHORT_CHAIN_LINKS = 4096


def follow_chains(
    links: DataFrame,
    keys: Sequence[str],
    node: str,
    successor: str,
    start: str,
    short_chain_links: int = MAX_SHORT_CHAIN_LINKS,
) -> DataFrame:
    """Add each link's 1-based ``position`` in its chain, counting from ``start``, or null if it is unreachable.

    ``keys`` identify a chain, within which ``node`` must be unique. Traversal stops at a null or unknown
    ``successor``, or before revisiting a node. Links are counted first: chains with up to ``short_chain_links`` links
    are traversed within a single row, and longer ones are distributed across the cluster.
    """
    links, link_count = materialize_and_count(links)
    long_chains = (
        links.groupBy(*keys)
        .count()
        .filter(F.col("count") > short_chain_links)
        .drop("count")
    )
    if link_count <= short_chain_links or long_chains.isEmpty():
        return _rank_in_arrays(links, keys, node, successor, start)
    short_chain_df = lookup_join(links, long_chains, *keys, how="left_anti")
    long_chain_df = materialize(lookup_join(links, long_chains, *keys, how="left_semi"))
    positions = _rank_by_pointer_jumping(long_chain_df, keys, node, successor, start)
    return _rank_in_arrays(short_chain_df, keys, node, successor, start).unionByName(
        long_chain_df.join(positions, [*keys, node], "left")
    )


def _rank_in_arrays(
    links: DataFrame, keys: Sequence[str], node: str, successor: str, start: str
) -> DataFrame:
    """Collect each chain into an array, resolve successors to indexes once, and rank links by pointer doubling."""
    link_struct = F.struct(*(name for name in links.columns if name not in keys))
    chains = links.groupBy(*keys).agg(F.collect_list(link_struct).alias("_chain"))
    chain = F.col("_chain")

    def init_state(nodes: Column) -> Column:
        def index_of(node_id: Column) -> Column:
            return F.nullifzero(F.array_position(nodes, node_id).cast("int"))

        jumps = F.transform(chain[successor], index_of)
        return F.struct(
            F.array(index_of(F.lit(start))).alias("path"), jumps.alias("jumps")
        )

    def double_path(state: Column, _: Column) -> Column:
        def advance(indexes: Column) -> Column:
            return F.transform(
                indexes, lambda index: F.try_element_at(state.jumps, index)
            )

        return F.struct(
            F.concat(state.path, advance(state.path)).alias("path"),
            advance(state.jumps).alias("jumps"),
        )

    def assign_positions(state: Column) -> Column:
        return F.transform(
            chain,
            lambda link, i: link.withField(
                "position", F.nullifzero(F.array_position(state.path, i + 1))
            ),
        )

    # A path as long as the chain covers all reachable links. Extra entries are nulls past the end or cycle repeats.
    doublings = F.array_repeat(F.lit(0), F.length(F.bin(F.size(chain) - 1)))
    initial_state = F.transform(F.array(chain[node]), init_state)[0]
    return chains.select(
        *keys,
        F.inline(F.aggregate(doublings, initial_state, double_path, assign_positions)),
    )


def _rank_by_pointer_jumping(
    links: DataFrame, keys: Sequence[str], node: str, successor: str, start: str
) -> DataFrame:
    """Rank links by pointer jumping (Wyllie, 1979). Each iteration doubles the ranked prefix of every chain."""
    node_keys = [*keys, node]
    initial_position = F.when(F.col(node) == start, F.lit(1).cast("long"))
    # Invariant: `_ahead` is the node `stride` steps ahead, and the first `stride` nodes of each chain have a position.
    state = links.select(
        *node_keys, F.col(successor).alias("_ahead"), initial_position.alias("position")
    )
    stride = 1
    while True:
        targets = state.select(
            *keys, F.col(node).alias("_ahead"), F.col("_ahead").alias("_further")
        )
        # Replace each node's pointer with its target's pointer, and give the target the node's position plus `stride`.
        pointer_update = f"{node}, _further, position"
        position_update = f"_ahead, NULL, position + {stride}"
        updates = lookup_join(state, targets, *keys, "_ahead").selectExpr(
            *keys,
            f"stack(2, {pointer_update}, {position_update}) AS ({node}, _ahead, position)",
        )
        non_null = updates.filter(F.isnotnull(node)).dropna(
            "all", subset=["_ahead", "position"]
        )
        merged = non_null.groupBy(*node_keys).agg(
            F.max("_ahead").alias("_ahead"), F.min("position").alias("position")
        )
        progress = Observation()
        state = materialize(
            merged.observe(progress, F.max("position").alias("furthest"))
        )
        stride *= 2
        if (progress.get["furthest"] or 0) < stride:
            return state.drop("_ahead")
