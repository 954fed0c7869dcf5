import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcube.llm.words import WordBatch
from tests.llm.brute_force import windows
from tests.llm.corpus import split_on_whitespace

TEXT_FRAGMENTS = st.sampled_from([" ", "\n", "a", "b", "\0", "é", "abcdefgh", "x" * 31])
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_each_text_and_hashes_match_only_for_equal_words(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert batch.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert batch.phrase(0, len(expected)).decode() == " ".join(expected)
    hashes = batch.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=30).map(" ".join), max_size=5),
    st.integers(1, 7),
)
def test_winnowing_fingerprint_depends_only_on_window_content(texts, width):
    batch = WordBatch(pa.array(texts, pa.string()))
    fingerprints = batch.winnow(batch.hashes(), width)
    all_windows = [window for text in texts for window in windows(text.split(), width)]
    pairs = set(
        zip(
            all_windows,
            fingerprints.value.repeat(fingerprints.n_windows).tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(set(all_windows))
