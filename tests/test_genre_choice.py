"""Test that genre predictions are independent of SHARED_FEATURES and shuffle few rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from lendhall.models import genres
from tests.support import create_library, measure_shuffle_writes, collect_tuples


def create_catalog(spark, num_books: int):
    rng = random.Random(3)
    words = [first + second for first in "абвгдежз" for second in "аеиоу"]
    books = [
        (n, " ".join(rng.sample(words, n % 6)), rng.randrange(60), rng.randrange(14))
        for n in range(num_books)
    ]
    return books, create_library(
        spark, books=books, genres=[(n, str(n)) for n in range(12)]
    )


@pytest.mark.parametrize("shared", [0, 20, 1000])
def test_predicts_top_scoring_candidate_regardless_of_shared_features(
    spark, monkeypatch, shared
):
    monkeypatch.setattr(genres, "SHARED_FEATURES", shared)
    books, library = create_catalog(spark, 400)
    rows = collect_tuples(genres.predict_genres(library).predictions)

    features = {
        n: {*title.split(), author, "size", "decade"} for n, title, author, _ in books
    }
    training = {
        n: label for n, label, held_out, _ in rows if label is not None and not held_out
    }
    priors = {
        genre: n / len(training) for genre, n in Counter(training.values()).items()
    }
    counts = defaultdict(Counter)
    for book_id, genre in training.items():
        for feature in features[book_id]:
            counts[feature][genre] += 1

    def weight(feature, genre: int) -> float:
        return math.log1p(counts[feature][genre] / (priors[genre] * genres.PRIOR_BOOKS))

    assert len(rows) == len(books)
    for book_id, _, _, predicted in rows:
        in_vocab = [feature for feature in features[book_id] if counts[feature]]
        candidates = {
            max((n, genre) for genre, n in counts[f].items())[1] for f in in_vocab
        }
        candidates |= {
            max((weight(f, genre), genre) for genre in counts[f])[1] for f in in_vocab
        }
        scores = {
            g: math.log(priors[g]) + sum(weight(f, g) for f in in_vocab)
            for g in candidates
        }
        assert predicted == max(
            candidates, key=lambda genre: (round(scores[genre], 9), genre)
        )


def test_books_are_not_shuffled_per_feature_and_candidate(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    books, library = create_catalog(spark, 3000)
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: genres.predict_genres(library)
    )
    assert 0 < shuffled_rows < 10 * len(books)
