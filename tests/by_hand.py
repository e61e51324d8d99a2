"""Pure-Python reference holdout split and effects model for (user, movie, rating, time) rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction
from statistics import fmean, quantiles


def filter_usable_rows(rows):
    return [row for row in rows if None not in row[:3] and math.isfinite(row[2])]


def deduplicate_usable_events(feed):
    """Return valid events, deduplicated by ID and sorted by log time, then ID."""
    events_by_id = {
        event[0]: event for event in feed if filter_usable_rows([event[1:]])
    }
    return sorted(events_by_id.values(), key=lambda event: (event[5], event[0]))


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@dataclass(frozen=True)
class ReferenceModel:
    mu: float
    b_i: dict
    b_u: dict
    n_i: Counter
    n_u: Counter

    def predict(self, row):
        """Predict a rating. Unseen users and movies default to an effect of 0."""
        return self.mu + self.b_i.get(row[1], 0) + self.b_u.get(row[0], 0)


def fit(rows, lam):
    def fit_effects(key_index, residual):
        groups = group_rows(rows, lambda row: row[key_index])
        return {
            key: math.fsum(map(residual, group)) / (len(group) + lam)
            for key, group in groups.items()
        }

    mu = fmean(row[2] for row in rows)
    b_i = fit_effects(1, lambda row: row[2] - mu)
    b_u = fit_effects(0, lambda row: row[2] - mu - b_i[row[1]])
    return ReferenceModel(
        mu, b_i, b_u, Counter(row[1] for row in rows), Counter(row[0] for row in rows)
    )


def error(rows, predict):
    return math.sqrt(fmean((row[2] - predict(row)) ** 2 for row in rows))


def draw(rows, fraction, salt):
    """Sample a stratified holdout and return (remaining, scorable holdout, cold-start holdout)."""

    def sort_key(row):
        digest = hashlib.md5(f"{salt}:{row[0]}:{row[1]}".encode()).hexdigest()
        return digest, row[2], row[3] is not None, row[3]

    ratings, holdout, remaining = [row[2] for row in rows], [], []
    boundaries = set(quantiles(ratings, method="inclusive")) - {min(ratings)}
    for stratum in group_rows(
        sorted(rows, key=sort_key), lambda row: sum(b < row[2] for b in boundaries)
    ).values():
        holdout_size = math.ceil(Fraction(fraction) * len(stratum))
        holdout, remaining = (
            holdout + stratum[:holdout_size],
            remaining + stratum[holdout_size:],
        )
    users = {row[0] for row in remaining}
    movies = {row[1] for row in remaining}
    by_scorable = group_rows(holdout, lambda row: row[0] in users and row[1] in movies)
    return remaining, by_scorable[True], by_scorable[False]


def split(rows, seed=1, validation_fraction="0.1", test_fraction="0.2"):
    remaining, validation, cold_start = draw(
        rows, validation_fraction, f"{seed}:validation"
    )
    train, test, dropped = draw(remaining + cold_start, test_fraction, f"{seed}:test")
    return {"train": train, "test": test, "dropped": dropped, "validation": validation}
