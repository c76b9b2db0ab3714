"""Absorption probabilities for a Markov chain derived from transition counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from turnledger.operators.frames import create_small_dataframe, union_by_name
from turnledger.operators.running import row_number, with_running_measures
from turnledger.sources.workspace import checkpoint_dataframe

TOLERANCE = 1e-12
_TILE_SCHEMA = "tile_row long, tile_column long, chances array<double>"


def absorption_probability(
    states: DataFrame, transitions: DataFrame, tile: int = 256
) -> DataFrame:
    """Solve ``probability = direct + transitions x probability`` and return ``state`` and ``probability``.

    ``states`` has ``state`` and ``direct``, the probability of reaching the target outcome in one step.
    ``transitions`` has ``state``, ``next_state`` and ``chance``. The chain must be able to terminate from any state.

    The outcome is the absorbing node 0. Squaring the transition matrix doubles the number of steps, and the
    probability mass left in transient states bounds the error. The matrix quickly becomes dense, so it is
    stored as dense tiles, which are paired by a Spark join and multiplied with NumPy.
    """
    nodes = checkpoint_dataframe(
        with_running_measures(
            states.select("state", "direct"), [], ["state"], node=row_number()
        )
    )
    edges = transitions.join(nodes, "state").join(
        nodes.selectExpr("state AS next_state", "node AS end"), "next_state"
    )
    outcome_edges = nodes.selectExpr("node", "0L AS end", "direct AS chance")
    self_loop = create_small_dataframe(
        states.sparkSession, [(0, 0, 1.0)], dict(outcome_edges.dtypes)
    )
    tiles = checkpoint_dataframe(
        _build_matrix_tiles(
            union_by_name(
                edges.select(*outcome_edges.columns), outcome_edges, self_loop
            ),
            tile,
        )
    )

    cell_exprs = ["tile_row", "tile_column", "posexplode(chances) AS (cell, chance)"]
    is_outcome = expr(f"tile_column = 0 AND cell % {tile} = 0")
    while (
        tiles.selectExpr(*cell_exprs)
        .filter(~is_outcome)
        .agg(F.sum("chance"))
        .first()[0]
        > TOLERANCE
    ):
        tiles = checkpoint_dataframe(_square_matrix(tiles, tile))
    absorbed = (
        tiles.selectExpr(*cell_exprs)
        .filter(is_outcome)
        .selectExpr(f"tile_row * {tile} + cell DIV {tile} node", "chance")
    )
    return nodes.join(absorbed, "node").selectExpr(
        "state", "least(chance, 1) AS probability"
    )


def _build_matrix_tiles(edges: DataFrame, tile: int) -> DataFrame:
    def build_tile(key: tuple, cells: pa.Table) -> pa.Table:
        probabilities = np.zeros((tile, tile))
        probabilities[
            cells["node"].to_numpy() % tile, cells["end"].to_numpy() % tile
        ] = cells["chance"].to_numpy()
        return pa.table(
            {
                "tile_row": key[:1],
                "tile_column": key[1:],
                "chances": [probabilities.ravel()],
            }
        )

    tiled_edges = edges.selectExpr(
        "*", f"node DIV {tile} AS tile_row", f"end DIV {tile} AS tile_column"
    )
    return tiled_edges.groupBy("tile_row", "tile_column").applyInArrow(
        build_tile, _TILE_SCHEMA
    )


def _square_matrix(tiles: DataFrame, tile: int) -> DataFrame:
    def multiply_tiles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        probabilities = np.zeros((tile, tile))
        for batch in batches:
            left, right = (
                batch[side].flatten().to_numpy().reshape(-1, tile, tile)
                for side in ("left", "right")
            )
            probabilities += (left @ right).sum(axis=0)
        yield pa.record_batch(
            {
                "tile_row": key[:1],
                "tile_column": key[1:],
                "chances": [probabilities.ravel()],
            }
        )

    tile_pairs = tiles.toDF("tile_row", "via", "left").join(
        tiles.toDF("via", "tile_column", "right").hint("merge"), "via"
    )
    return tile_pairs.groupBy("tile_row", "tile_column").applyInArrow(
        multiply_tiles, _TILE_SCHEMA
    )
