"""Fantasy scoring rules and per-play event flags.

Two rule sets exist and they disagree on purpose: the season build (SQL path)
and the feature path (R path) score batters differently. Weights are data in
a ``BattingRules`` object so other presets can be added without new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions import codes
from dugout.functions.scalars import col


@dataclass(frozen=True)
class BattingRules:
    single: float
    double: float
    triple: float
    home_run: float
    walk_or_hbp: float  # event codes 14 and 16; intentional walks earn nothing
    rbi: float  # per run batted in, on every scoring event except home runs
    run_scored: float = 0.0  # bonus when the batter scores (bat_fate_id 4)
    rbi_on_run_scored: float = 0.0  # RBI weight added again with that bonus


# Season build: the walk weight ends up as the pitcher's -0.6, as the source scores it.
SEASON_BUILD_RULES = BattingRules(single=3, double=5, triple=8, home_run=10, walk_or_hbp=-0.6, rbi=2)
# The same weights with the walk value the season build declares (+2).
SEASON_BUILD_DECLARED_RULES = BattingRules(single=3, double=5, triple=8, home_run=10, walk_or_hbp=2, rbi=2)
# Feature path: higher weights plus a run-scored bonus that repeats RBI points.
FEATURE_RULES = BattingRules(single=3, double=6, triple=9, home_run=12, walk_or_hbp=3, rbi=3,
                             run_scored=3, rbi_on_run_scored=3)


def batting_points(rules: BattingRules, event_cd: str | Column = "event_cd",
                   rbi_ct: str | Column = "rbi_ct", bat_fate_id: str | Column = "bat_fate_id") -> Column:
    """Points a batter earns on one play under ``rules`` (a double)."""
    ev, rbi = col(event_cd), col(rbi_ct).cast("double")
    base = (F.when(ev == codes.EVENT_HOME_RUN, F.lit(float(rules.home_run)))
            .when(ev == codes.EVENT_SINGLE, rules.single + rbi * rules.rbi)
            .when(ev == codes.EVENT_DOUBLE, rules.double + rbi * rules.rbi)
            .when(ev.isin(codes.EVENT_WALK, codes.EVENT_HIT_BY_PITCH), rules.walk_or_hbp + rbi * rules.rbi)
            .when(ev == codes.EVENT_TRIPLE, rules.triple + rbi * rules.rbi)
            .otherwise(F.lit(0.0)))
    if rules.run_scored or rules.rbi_on_run_scored:
        bonus = rules.run_scored + rbi * rules.rbi_on_run_scored
        base = base + F.when(col(bat_fate_id) == codes.FATE_SCORED, bonus).otherwise(F.lit(0.0))
    return base


def pitching_points(event_cd: str | Column = "event_cd") -> Column:
    """Pitcher points per play: strikeout +2; hit, walk or hit batter -0.6; else 0."""
    ev = col(event_cd)
    return (F.when(ev == codes.EVENT_STRIKEOUT, F.lit(2.0))
            .when(ev.isin(*codes.HIT_EVENTS), F.lit(-0.6))
            .when(ev.isin(codes.EVENT_WALK, codes.EVENT_HIT_BY_PITCH), F.lit(-0.6))
            .otherwise(F.lit(0.0)))


def matchup_code(bat_hand: str | Column = "bat_hand_cd", pit_hand: str | Column = "pit_hand_cd") -> Column:
    """Batter/pitcher hand pair: RR 1, RL 2, LR 3, anything else (NULL too) 4."""
    b, p = col(bat_hand), col(pit_hand)
    return (F.when((b == "R") & (p == "R"), F.lit(1))
            .when((b == "R") & (p == "L"), F.lit(2))
            .when((b == "L") & (p == "R"), F.lit(3))
            .otherwise(F.lit(4)))


def event_flags(event_cd: str | Column = "event_cd", ab_fl: str | Column = "ab_fl",
                balls: str | Column = "pa_ball_ct",
                swing_strikes: str | Column = "pa_swingmiss_strike_ct") -> dict[str, Column]:
    """The eleven per-play counters (as ints), keyed by their short names."""
    ev = col(event_cd)
    ab = F.coalesce(col(ab_fl) == "T", F.lit(False))

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return {
        "hits": flag(ev.isin(*codes.HIT_EVENTS)),
        "ab": flag(ab),
        "singles": flag(ev == codes.EVENT_SINGLE),
        "doubles": flag(ev == codes.EVENT_DOUBLE),
        "triples": flag(ev == codes.EVENT_TRIPLE),
        "hr": flag(ev == codes.EVENT_HOME_RUN),
        "pa": flag(ab | ev.isin(codes.EVENT_WALK, codes.EVENT_INTENTIONAL_WALK, codes.EVENT_HIT_BY_PITCH)),
        "ibb": flag(ev == codes.EVENT_INTENTIONAL_WALK),
        "ubb": flag(ev == codes.EVENT_WALK),
        "balls": col(balls),
        "swing_strikes": col(swing_strikes),
    }


COUNTERS = ("hits", "ab", "singles", "doubles", "triples", "hr", "pa", "ibb", "ubb", "balls", "swing_strikes")
