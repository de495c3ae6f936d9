"""Jobs that publish the players and selection lists of sports squads.

Each list is an array in a single row, so positions need no window function and nothing here
shuffles. This also keeps each squad's lines contiguous and ordered in the text outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.text import render_template
from sparkledger.operators.ordering import (
    explode_with_position,
    pick_positions,
    rank_matches,
    union_ordered,
)
from sparkledger.sources.catalog import SQUADS
from sparkledger.sources.tables import Inputs
from sparkledger.storage.outputs import DraftRelease, Output

# Inclusive upper bound for a low score, and the output line template for a player.
LOW_SCORE = 70
PLAYER_LINE = "Mr. {player_name} {score}"

SELECTION_LISTS = ("first_list", "second_list")

# Picks use fixed positions rather than parity: players after the sixth are never picked.
PICKS = {"odd": (1, 3, 5), "even": (2, 4, 6)}
ORDINALS = ["First", "Second", "Third", "Fourth", "Fifth", "Sixth"]
PICK_LINE = "{ordinal}: {player_name}"


def player_score_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    at_most: int = LOW_SCORE,
) -> DataFrame:
    """Publish each squad's players in order, and a separate list of its low scorers."""
    ranked = rank_matches(F.col("players"), lambda player: player["score"] <= at_most)
    players = (
        explode_with_position(
            SQUADS.read(spark, inputs), ["squad_id"], ranked, "ranked"
        )
        .select("squad_id", "pos", "ranked.entry.*", "ranked.rank")
        .withColumns({"line": render_template(PLAYER_LINE), "low_pos": F.col("rank")})
        .drop("rank")
    )
    with Output(spark, output).publish() as release:
        _write_list(release, "players", players, "pos", "line")
        _write_list(
            release, "low_scorers", players.dropna(subset="low_pos"), "low_pos", "line"
        )
    return players


def selection_entries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode and union both selection lists. Sort by (source_index, pos) for the merged order."""
    squads = SQUADS.read(spark, inputs)
    return union_ordered(
        [
            explode_with_position(squads, ["squad_id"], list_col, "player_name")
            for list_col in SELECTION_LISTS
        ]
    )


def picked_players(spark: SparkSession, inputs: Inputs, pick: str = "odd") -> DataFrame:
    """Return each squad's `odd` or `even` picks from its merged selection lists."""
    squads = SQUADS.read(spark, inputs)
    return pick_positions(
        squads, ["squad_id"], _merged_names(), "player_name", PICKS[pick]
    )


def squad_merge_job(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish each squad's concatenated selection lists, and its odd and even picks."""
    squads = SQUADS.read(spark, inputs).withColumn(
        "n_first", F.size(_names_or_empty(SELECTION_LISTS[0]))
    )
    pos = F.col("pos")
    pick = F.coalesce(
        *[F.when(pos.isin(*positions), name) for name, positions in PICKS.items()]
    )
    line = render_template(PICK_LINE, ordinal=F.get(F.lit(ORDINALS), pos - 1))
    merged = explode_with_position(
        squads, ["squad_id", "n_first"], _merged_names(), "player_name"
    ).select(
        "squad_id",
        "pos",
        (pos > F.col("n_first")).cast("int").alias("source_index"),
        "player_name",
        pick.alias("pick"),
        F.when(pick.isNotNull(), line).alias("line"),
    )
    with Output(spark, output).publish() as release:
        _write_list(release, "merged", merged, "pos", "player_name")
        for name in PICKS:
            picked = merged.filter(F.col("pick") == name)
            _write_list(release, f"{name}_picks", picked, "pos", "line")
    return merged


def _names_or_empty(selection: str) -> Column:
    return F.coalesce(selection, F.array())


def _merged_names() -> Column:
    return F.concat(*map(_names_or_empty, SELECTION_LISTS))


def _write_list(
    release: DraftRelease, name: str, entries: DataFrame, pos_col: str, text_col: str
) -> None:
    """Write one tab-separated line per entry: squad id, position and text."""
    line = render_template(
        "{squad_id}\t{position}\t{text}", position=F.col(pos_col), text=F.col(text_col)
    )
    release.lines(name, entries.select(line.alias("line")), "line")
