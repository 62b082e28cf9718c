"""How much each character raises a party's chance of a clear, apart from its teammates.

The log-odds of a clear are one constant for all reports plus one effect per member. The
effects are those that explain the results best while staying small (a penalty of half
their squares), so a character seen once or twice is not credited with a whole result.

There is one unknown per character, so effects never come together in the driver or in one
task. Characters mostly play within one circle, so reports are dealt out in parts by circle,
and every character is at home in the part where it plays most. A part improves the effects
of its own characters together; conjugate gradients bring the parts into agreement, however
much they share. Between steps, parts exchange only the values of characters who also play
elsewhere, and a few sums reach the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.parts import part_count
from raidlake.operators.lineups import drop_incomplete
from raidlake.session import checkpoint_root, stored
from raidlake.sources import tables

# No effect is further from the exact one than the length of the gradient, as the penalty's
# second derivative is 1. This bound keeps every odds ratio within 1 %.
TOLERANCE = 0.008
# A part solves for its own characters until the error has shrunk to this share.
PART_TOLERANCE = 1e-4
# Reports of a larger circle are spread over several parts.
CIRCLE_REPORTS = 20_000
# Step lengths at which the slope is taken; the best length lies where it crosses zero.
LENGTHS = np.linspace(0, 4, 17)
# After so many steps the parts are written out, so that their history stays short.
STORED_STEPS = 10


def report_members(roster: DataFrame) -> DataFrame:
    """Distinct (report_id, character_id, cleared 0/1) of each report's latest fetch."""
    rows = drop_incomplete(roster)
    fetches = rows.groupBy("report_id", "query_date").agg(F.max("encounter_status").alias("status"))
    latest = fetches.groupBy("report_id").agg(F.max(F.struct("query_date", "status")).alias("last"))
    latest = latest.select("report_id", "last.query_date", (F.col("last.status") == 1).cast("double").alias("cleared"))
    return rows.join(latest, ["report_id", "query_date"]).select("report_id", "character_id", "cleared").distinct()


def placed_members(members: DataFrame, parts: int) -> DataFrame:
    """Every membership with the part of its report, and its character's home part and number of reports.

    A report starts in the circle of the member with the least hash. Then characters take the most
    frequent circle of their reports, and reports that of their members.
    """
    circles = members.groupBy("report_id").agg(F.min(F.xxhash64("character_id")).alias("circle"))
    usual = members.join(circles, "report_id").groupBy("character_id").agg(F.mode("circle", True).alias("circle"))
    circles = members.join(usual, "character_id").groupBy("report_id").agg(F.mode("circle", True).alias("circle"))
    pieces = circles.groupBy("circle").agg(F.ceil(F.count("*") / CIRCLE_REPORTS).alias("pieces"))
    piece = F.pmod(F.xxhash64("report_id"), F.col("pieces"))
    part = F.pmod(F.xxhash64("circle", piece), F.lit(parts)).cast("int").alias("part")
    placed = circles.join(pieces, "circle").select("report_id", part)
    rows = stored(members.join(placed, "report_id"), "clear-effects")
    homes = rows.groupBy("character_id").agg(F.mode("part", True).alias("home"), F.count("*").alias("reports"))
    return rows.join(homes, "character_id")


class Part:
    """The reports of one part with all their members: first those at home here, then guests."""

    def __init__(self, rows: pd.DataFrame, constant: float):
        self.number = int(rows["part"].iloc[0])
        self.report, reports = pd.factorize(rows["report_id"])
        self.cleared = np.zeros(len(reports))
        self.cleared[self.report] = rows["cleared"]
        people = rows.drop_duplicates("character_id")
        here = people["home"] == self.number
        people = pd.concat([people[here], people[~here]])
        self.member = pd.Index(people["character_id"]).get_indexer(rows["character_id"])
        self.size = int(here.sum())
        self.names = people["character_id"].to_numpy(object)
        self.reports = people["reports"].to_numpy()[: self.size]
        self.guests = {int(home): at for home, at in people.reset_index().groupby("home").indices.items() if home != self.number}
        self.abroad: dict[int, np.ndarray] = {}  # by part: which characters from here play there
        at_home = self.member < self.size
        self.home_report, self.home_member = self.report[at_home], self.member[at_home]
        self.log_odds = np.full(len(reports), constant)
        self.change = np.zeros(len(reports))
        self.effect, self.gradient, self.direction, self.solved, self.tied = np.zeros((5, self.size))
        self.sums = np.zeros(1)

    def per_report(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.report, values[self.member], len(self.cleared))

    def per_member(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.member, values[self.report], len(self.names))

    # Characters who play elsewhere are made known to their home once.

    def send_names(self) -> list:
        return [(home, self.names[at]) for home, at in self.guests.items()]

    def take_names(self, messages: list) -> None:
        own = pd.Index(self.names[: self.size])
        self.abroad = {part: own.get_indexer(names) for part, names in messages}
        self.names = np.concatenate([self.names[: self.size], np.full(len(self.names) - self.size, None)])

    # From the reports to the characters: the gradient, and what a part makes of its share.

    def move(self, length: float) -> None:
        self.log_odds += length * self.change
        self.effect += length * self.direction

    def _errors(self) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-self.log_odds))
        return chance - self.cleared, chance * (1 - chance)

    def send_errors(self) -> list:
        error, weight = map(self.per_member, self._errors())
        return [(home, (error[at], weight[at])) for home, at in self.guests.items()]

    def take_errors(self, messages: list) -> None:
        error, weight = self._errors()
        gradient = self.per_member(error)[: self.size] + self.effect
        own = self.per_member(weight)[: self.size]
        elsewhere = np.zeros(self.size)
        for part, (errors, weights) in messages:
            gradient[self.abroad[part]] += errors
            elsewhere[self.abroad[part]] += weights
        before, self.gradient = self.gradient, gradient
        shared = own + elsewhere
        self.solved = self._solve(gradient, weight, own, elsewhere)
        self.tied = self._solve(shared, weight, own, elsewhere)
        self.sums = np.array([
            gradient @ gradient, error.sum(), weight.sum(), elsewhere.sum(), shared @ self.solved, shared @ self.tied,
            gradient @ self.solved, gradient @ self.tied, before @ self.solved, before @ self.tied, gradient @ self.direction,
        ])

    def _solve(self, rest: np.ndarray, weight: np.ndarray, own: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
        """Newton's step for the characters at home here, as if guests and other parts stood still."""
        found, curvature = np.zeros(self.size), 1 + own + elsewhere
        scaled = rest / curvature
        direction, size = scaled, rest @ scaled
        enough = size * PART_TOLERANCE**2
        while size > enough:
            pull = weight * np.bincount(self.home_report, direction[self.home_member], len(weight))
            pull = np.bincount(self.home_member, pull[self.home_report], self.size) + (1 + elsewhere) * direction
            length = size / (direction @ pull)
            found = found + length * direction
            rest = rest - length * pull
            scaled = rest / curvature
            size, before = rest @ scaled, size
            direction = scaled + size / before * direction
        return found

    # From the characters to the reports: how the log-odds change along the new direction.

    def turn(self, turn: float, shift: float) -> None:
        self.direction = turn * self.direction - self.solved + shift * self.tied

    def send_direction(self) -> list:
        return [(part, self.direction[at]) for part, at in self.abroad.items()]

    def take_direction(self, messages: list, constant: float) -> None:
        everyone = np.concatenate([self.direction, np.zeros(len(self.names) - self.size)])
        for home, values in messages:
            everyone[self.guests[home]] = values
        self.change = self.per_report(everyone) + constant
        slopes = [self.change @ (1 / (1 + np.exp(-self.log_odds - length * self.change)) - self.cleared) for length in LENGTHS]
        self.sums = np.array(slopes) + self.direction @ self.effect + LENGTHS * (self.direction @ self.direction)


def _exchange(parts: RDD, before: Callable, send: Callable, take: Callable) -> RDD:
    """The parts after ``before`` and after each has taken what the others sent to it."""

    def prepared(row):
        before(row[1])
        return row

    def sent(row):
        return [(to, (row[0], message)) for to, message in send(row[1])]

    def taken(rows):
        rows = iter(rows)
        for number, part in rows:  # a part comes before its messages
            take(part, [message for _, message in rows])
            yield number, part

    parts = parts.map(prepared, preservesPartitioning=True)
    messages = parts.flatMap(sent).partitionBy(parts.getNumPartitions(), int)
    return parts.union(messages).mapPartitions(taken, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)


def _sums(parts: RDD) -> np.ndarray:
    return parts.map(lambda row: row[1].sums).reduce(np.add)


def clear_effects(roster: DataFrame) -> DataFrame:
    """(character_id, reports, odds_ratio): by what factor a member changes the odds of a clear.

    Only complete roster rows count, and of each report only its latest fetch. If all
    reports are cleared, or none, nothing tells characters apart and every ratio is 1.
    """
    checkpoint_root(roster.sparkSession)
    members = stored(report_members(roster), "clear-effects")
    total, cleared = members.groupBy("report_id").agg(F.max("cleared").alias("cleared")).agg(F.count("*"), F.sum("cleared")).first()
    if not cleared or cleared == total:
        return members.groupBy("character_id").agg(F.count("*").alias("reports")).withColumn("odds_ratio", F.lit(1.0))

    constant = math.log(cleared / (total - cleared))
    count = part_count(members)
    packed = placed_members(members, count).groupBy("part").applyInPandas(
        lambda rows: pd.DataFrame({"part": rows["part"].iloc[:1], "packed": [pickle.dumps(Part(rows, constant))]}), "part int, packed binary"
    )
    parts = packed.rdd.map(lambda row: (row.part, pickle.loads(row.packed))).partitionBy(count, int)
    fitted = _fit(_exchange(parts, lambda part: None, Part.send_names, Part.take_names))
    rows = fitted.flatMap(lambda row: zip(row[1].names.tolist(), row[1].reports.tolist(), np.exp(row[1].effect).tolist()))
    effects = roster.sparkSession.createDataFrame(rows, "character_id string, reports bigint, odds_ratio double", verifySchema=False)
    effects = stored(effects, "clear-effects")
    fitted.unpersist()
    return effects


def _fit(parts: RDD) -> RDD:
    """The parts with the best effects."""
    length = constant = last_error = last_size = 0.0
    step = 0
    while True:
        step += 1
        at_reports = parts
        parts = _exchange(at_reports, lambda part, length=length: part.move(length), Part.send_errors, Part.take_errors)
        if step % STORED_STEPS == 0:
            parts.checkpoint()
        square, error, weight, elsewhere, shared_solved, shared_tied, *products = _sums(parts)
        at_reports.unpersist()
        if square + error**2 / weight <= TOLERANCE**2:
            return parts
        # The constant takes part in every step like one more character.
        shift = (error - shared_solved) / (weight + elsewhere - shared_tied)
        size = products[0] - shift * products[1] + shift * error
        overlap = products[2] - shift * products[3] + shift * last_error
        turn = max(0.0, (size - overlap) / last_size) if last_size else 0.0
        if turn * (products[4] + constant * error) >= size:
            turn = 0.0
        constant = turn * constant - shift
        last_error, last_size = error, size
        at_members = parts
        parts = _exchange(
            at_members,
            lambda part, turn=turn, shift=shift: part.turn(turn, shift),
            Part.send_direction,
            lambda part, messages, constant=constant: part.take_direction(messages, constant),
        )
        length = float(np.interp(0.0, _sums(parts), LENGTHS))
        at_members.unpersist()


def character_clear_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of every character over all landing days."""
    return clear_effects(tables.party_roster(spark, folder))
