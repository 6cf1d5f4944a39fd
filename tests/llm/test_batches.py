import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import batches
from tillroll.llm.batches import WordCache, chunk_slices, split_words

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b" ", b"\n", b"\x00", b"\x1c", b"a", b"b", b"abcdefg"])
    ).map(b"".join)
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_matches_bytes_split_without_hash_collisions(texts):
    words = split_words(texts)
    word_bytes = words.spell(slice(None))
    hashes = words.hashes().tolist()
    assert word_bytes == b" ".join(texts).split() and list(words.lengths) == [
        len(text.split()) for text in texts
    ]
    assert len(set(zip(word_bytes, hashes))) == len(set(word_bytes)) == len(set(hashes))


def test_undersized_word_cache_returns_correct_values(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 100)
    cache = WordCache(lambda words: np.array([int(word) for word in words], np.int64))
    numbers = np.arange(500) % 37
    for _ in range(2):
        assert list(cache(split_words([b"%d" % number for number in numbers]))) == list(
            numbers
        )


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
