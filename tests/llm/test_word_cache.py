import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhall.llm import word_cache
from tests.llm.support import make_text_batch

WORDS = st.builds(
    lambda length, suffix: "a" * length + suffix,
    st.sampled_from([0, 7, 15, 21, 22, 23, 254]),
    st.text("a\0", min_size=1, max_size=2),
)


@given(st.lists(st.lists(WORDS), max_size=6))
@settings(deadline=None, max_examples=300)
def test_lookup_returns_correct_values_on_slot_collision(batches):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_cache, "SLOTS", 2)
        patch.setattr(word_cache, "CAPACITY", 500)
        cache = word_cache.WordCache(
            lambda words: (words.data, words.offsets), np.uint8
        )
        for words in (make_text_batch(*batch) for batch in batches):
            values, offsets = cache.look_up(
                words.data, words.offsets[:-1], words.lengths
            )
            assert values.tolist() == words.data.tolist()
            assert offsets.tolist() == words.offsets.tolist()


def test_short_words_are_computed_once():
    computed = []

    def compute(words):
        computed.extend(words)
        return words.data, words.offsets

    cache = word_cache.WordCache(compute, np.uint8)
    words = make_text_batch("one", "two", "one")
    for _ in range(2):
        cache.look_up(words.data, words.offsets[:-1], words.lengths)
    assert computed == [b"one", b"two"]
