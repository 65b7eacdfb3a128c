"""Reference implementation of the recommender for small tables, using dense matrices and loops."""

from collections import defaultdict

import numpy as np

from meeplemill.plans.statements import load_statement
from tests.support import run_sql


def run_reference_sql(name, data_dir):
    """Run the named SQL statement and return its rows as dicts."""
    return run_sql(load_statement(name), data_dir).to_pylist()


def min_max_scale(values):
    non_null = [value for value in values.values() if value is not None]
    low = min(non_null, default=0)
    high = max(non_null, default=0)
    return {
        game: (
            0.0
            if value is None
            else 0.5 if low == high else (value - low) / (high - low)
        )
        for game, value in values.items()
    }


def best(scores, top_k):
    return sorted(scores, key=lambda game: (-round(scores[game], 6), game))[:top_k]


class Catalog:
    def __init__(self, data_dir):
        self.games = {
            game["game_id"]: game
            for game in run_reference_sql("unique_games", data_dir)
        }
        entries = run_reference_sql("content_vectors", data_dir)
        vector_size = 1 + max(entry["position"] for entry in entries)
        self.vectors = {game: np.zeros(vector_size) for game in self.games}
        for entry in entries:
            self.vectors[entry["game_id"]][entry["position"]] = entry["value"]

    def candidates(self, request):
        return [
            game_id
            for game_id, game in self.games.items()
            if game["min_players"] <= request["players"] <= game["max_players"]
            and game["playing_time"] is not None
            and game["playing_time"] <= request["max_duration_minutes"]
            and request["mode"]
            != ("competitive" if game["is_cooperative"] else "cooperative")
            and game_id not in request["liked_game_ids"]
        ]

    def content(self, liked_ids, candidates):
        profile = np.mean([self.vectors[game] for game in set(liked_ids)], axis=0)
        norm = np.linalg.norm(profile) or 1
        return {game: float(profile @ self.vectors[game] / norm) for game in candidates}

    def cold(self, liked_ids, candidates):
        content_scores = self.content(liked_ids, candidates)
        popularity = min_max_scale(
            {game: self.games[game]["bayes_average"] for game in candidates}
        )
        return {
            game: 0.7 * content_scores[game] + 0.3 * popularity[game]
            for game in candidates
        }


def compute_raw_scores(factors, liked_ids, candidates):
    all_factors = np.array(list(factors.values()), float)
    liked_factors = np.array(
        [factors[game] for game in set(liked_ids) if game in factors], float
    )
    user_vector = np.zeros(all_factors.shape[1])
    if len(liked_factors):
        normal_matrix = (
            all_factors.T @ all_factors
            + liked_factors.T @ liked_factors
            + 0.1 * len(liked_factors) * np.eye(len(user_vector))
        )
        user_vector = np.linalg.solve(normal_matrix, 2 * liked_factors.sum(axis=0))
    return {
        game: float(user_vector @ factors[game]) if game in factors else None
        for game in candidates
    }


class Split:
    """Holdout split, with the training set as a dense user-by-game interaction matrix."""

    def __init__(self, data_dir):
        self.train = defaultdict(dict)
        self.test = defaultdict(dict)
        for row in run_reference_sql("holdout_split", data_dir):
            getattr(self, row["side"])[row["username"]][row["game_id"]] = row["rating"]
        self.users = sorted(self.train)
        self.games = sorted(
            {game for ratings in self.train.values() for game in ratings}
        )
        self.strengths = np.array(
            [
                [self.train[user].get(game, 0) / 10 for game in self.games]
                for user in self.users
            ]
        )

    def likes(self, split_name, user):
        return {
            game
            for game, rating in getattr(self, split_name)[user].items()
            if rating >= 7
        }

    def loss(self, user_factors, game_factors, ridge=0.1):
        preferences = self.strengths > 0
        error = (1 + abs(self.strengths)) * (
            preferences - user_factors @ game_factors.T
        ) ** 2
        penalty = preferences.sum(1) @ (user_factors**2).sum(1) + preferences.sum(
            0
        ) @ (game_factors**2).sum(1)
        return error.sum() + ridge * penalty

    def losses(self, game_factors, iterations):
        for _ in range(iterations):
            user_factors = solve_factors(self.strengths, game_factors)
            game_factors = solve_factors(self.strengths.T, user_factors)
            yield self.loss(user_factors, game_factors)


def solve_factors(strengths, fixed_factors, ridge=0.1):
    factors = np.zeros((len(strengths), fixed_factors.shape[1]))
    for row, row_strengths in enumerate(strengths):
        if num_positive := (row_strengths > 0).sum():
            weighted = fixed_factors.T * (1 + abs(row_strengths))
            normal_matrix = weighted @ fixed_factors + ridge * num_positive * np.eye(
                fixed_factors.shape[1]
            )
            factors[row] = np.linalg.solve(
                normal_matrix, weighted @ (row_strengths > 0)
            )
    return factors
