"""Test that word hashes are equal if and only if the words are byte-identical."""

from hypothesis import given, settings
from hypothesis import strategies as st

from celltrail.llm.texts import hash_words_of_texts

TEXT_STRATEGY = st.lists(
    st.sampled_from([b"a", b"aaaaaaa", b"b", b"\0", b"\xa0", b" ", b"\r", b"\t"])
).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY))
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    word_hash_pairs = {
        pair
        for text, hashes in zip(texts, hash_words_of_texts(texts), strict=True)
        for pair in zip(text.split(), hashes.tolist(), strict=True)
    }
    assert (
        len(word_hash_pairs)
        == len({word for word, _ in word_hash_pairs})
        == len({value for _, value in word_hash_pairs})
    )
