"""Text operators against brute force, exact round trips and odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from shoplake.llm import digest, language, lm, mixing, piece_bpe, repetition, simhash, token_files, toxicity, warc
from shoplake.session import run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
ODD = [(1, "one two three four"), (2, None), (3, ""), (4, "one two three four"), (5, "  \t\n "), (6, "Ünï, 12 <|endoftext|>  x's\n\n y " * 40), (6, "again"), (None, "no key")]
SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null keys and texts, copies, a repeated key, and a column named like a result."""
    return spark.createDataFrame([(i, t, None if i == 1 else "s", "x") for i, t in ODD], SCHEMA)


def test_repeat_lengths_match_brute_force():
    draw = np.random.default_rng(3)
    for _ in range(60):
        symbols = draw.integers(0, 3, draw.integers(0, 40))
        n = len(symbols)
        want = [max([k for j in range(n) if j != i for k in range(n - max(i, j) + 1) if (symbols[i : i + k] == symbols[j : j + k]).all()], default=0) for i in range(n)]
        assert repetition.repeat_lengths(symbols, 1).tolist() == want


def test_repetition_of_odd_rows(odd_rows):
    found = repetition.judge_repetition(odd_rows, ["doc_id"], "text").collect()
    assert len(found) == len(ODD)
    assert {r["n_words"] for r in found if r["doc_id"] in (2, 3, 5)} == {0}
    assert not any(r["kept"] for r in found)


def test_each_limit_on_long_passages_rejects_texts_that_pass_the_plain_rule(spark):
    def text(n: int, *repeats: int) -> str:
        """``n`` words of which passages of the given lengths stand twice."""
        fresh = [f"w{i}" for i in range(n - sum(repeats))]
        starts = np.cumsum([0, *repeats])
        again = [[f"gap{k}", *fresh[a:b]] for k, (a, b) in enumerate(zip(starts, starts[1:]))]
        return " ".join([*fresh[: len(fresh) - len(repeats)], *(w for part in again for w in part)])

    texts = {"clean": text(300), "quote": text(300, 11), "many": text(300, 11, 11), "one": text(300, 14), "long": text(5000, 101)}
    found = repetition.judge_repetition(spark.createDataFrame(list(texts.items()), "name string, text string"), ["name"], "text").collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["name"]: (r["covered_words"], r["longest_repeat"]) for r in found} == {"clean": (0, 0), "quote": (22, 11), "many": (44, 11), "one": (28, 14), "long": (202, 101)}
    assert {r["name"] for r in found if r["kept"]} == {"clean", "quote"}


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_links_match_all_pairs(spark, crowd):
    draw = np.random.default_rng(5)
    base = [int(x) for x in draw.integers(-(1 << 63), (1 << 63) - 1, 12)]
    values = sorted({b ^ sum(1 << int(i) if i < 63 else -(1 << 63) for i in set(draw.integers(0, 64, k))) for b in base for k in (0, 1, 1, 2, 3)})
    root = {v: v for v in values}
    for a, b in combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if r == old else r for k, r in root.items()}
    folder = run_folder(spark, "links")
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), folder, crowd)
    got = {r["node"]: r["root"] for r in simhash.connected_components(links, folder).collect()}
    assert {v: got.get(v, v) for v in values} == root


def test_near_duplicates_of_odd_and_no_rows(spark, odd_rows):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_rows, "doc_id", "text", run_folder(spark, "odd")).collect()}
    assert found[4] == 1 and found[2] == found[3] == found[5] == 2
    assert simhash.near_duplicates(odd_rows.limit(0), "doc_id", "text", run_folder(spark, "none")).count() == 0


def test_byte_bpe_equals_tiktoken_and_decodes(odd_rows):
    import tiktoken

    tokens = piece_bpe.read_ranks(RANKS)
    wanted = tiktoken.Encoding("own", pat_str=piece_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = piece_bpe.decode_ids(piece_bpe.encode_texts(odd_rows, "doc_id", "text", RANKS), "ids", RANKS).collect()
    texts = [t or "" for _, t in ODD]
    assert sorted((r["ids"], bytes(r["decoded"])) for r in rows) == sorted((wanted.encode_ordinary(t), t.encode()) for t in texts)


def test_new_words_of_letters_are_encoded_together():
    """Words made up for the test; each has the ids that it has alone, but few texts reach the tokenizer."""
    encode, sent = token_files.WordEncoder(WORDS), []
    whole = encode.tokenizer
    new = [f"{a}{b}{c}".encode() for a in "aßéжか" for b in "xyzñ한" for c in ("", "ing", "ɐ", "ı", "ª")] + [b"it's", b"a.b", b"7up", b"\xff", "e\u0301t".encode()]

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encode.tokenizer = Counted()
    found = encode.encode([b" ".join(new)])
    assert len(sent) <= 6
    alone = [whole.encode(w.decode("utf-8", "replace"), add_special_tokens=False).ids for w in new]
    assert np.frombuffer(found[0], encode.width).tolist() == sum(alone, [])


def test_words_of_letters_need_no_search_for_pieces():
    """Words made up for the test; only those with other characters pass through the tokenizer's search for pieces."""
    encode, sent = token_files.WordEncoder(WORDS), []
    whole = encode.tokenizer

    class Noted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encode.tokenizer = Noted()
    text = "Lowing lowing, señor ÀÉ жираф 한글 a1 x... endoftext don't"
    found = encode.encode([text.encode()])
    assert sorted(sent) == sorted([",", "a1", "x...", "don't"])
    assert np.frombuffer(found[0], encode.width).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd_rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(WORDS)
    whole.encode_special_tokens = True
    files = token_files.write_token_files(odd_rows, "doc_id", "text", WORDS, run_folder(spark, "ids"))
    assert token_files.TokenFiles.open(spark, files.folder) == files
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 99)], "doc_id long")
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in token_files.fetch_tokens(files, asked, "doc_id").collect()}
    assert found == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in ODD[:5]}


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = np.unique(np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 5000))
    perfect = token_files.PerfectHash.build(keys)
    assert sorted(perfect.find(keys)) == list(range(len(keys)))
    assert (perfect.find(keys + 1) == -1).mean() > 0.99


def test_archives_round_trip_and_keyed_access(spark, odd_rows):
    index = warc.write_archives(odd_rows, "doc_id", "source", "text", run_folder(spark, "warc"), "2026-01-01T00:00:00Z")
    found = {r["key"]: r for r in warc.read_archives(index).collect()}
    assert found[1]["refers_to"] == 4 and found[4]["record_type"] == "response" and found[2]["refers_to"] == 3
    place = index.where("key = 4").first()
    fields, block = warc.BundleReader(place["bundle"]).record(place["frame"], place["offset"])
    assert fields["WARC-Record-ID"] == "<urn:record:4>" and block.endswith(b"one two three four")


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), "abc"[i % 3] if i % 10 else None, "") for i in range(600)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", "source", run_folder(spark, "mix")).toPandas()
    assert found["copies"].between(0, 2).all() and len(found) == 600
    for _, group in found.groupby(["source_size", "target"]):
        assert abs((group["copies"] * group["size"]).sum() - group["target"].iloc[0]) <= 50


def test_models_on_held_out_texts(spark):
    draw = np.random.default_rng(2)
    stems = {"aa": ["gron", "stal", "brek"], "bb": ["mio", "lua", "sei"]}
    rows = [(i, " ".join(draw.choice(stems[k], 30)), k, "") for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train_language_model(docs.where("doc_id < 80"), "doc_id", "text", "source")
    found = language.predict_language(docs, ["doc_id", "source"], "text", model).where("doc_id >= 80").collect()
    assert all(r["lang_pred"] == r["source"] for r in found)
    assert language.train_language_model(docs.limit(0), "doc_id", "text", "source") is None

    calm = [b"calm", b"tree", b"river", b"stone"]
    texts = [b" ".join([*draw.choice(calm, 20), *([b"vilezor" + e] if bad else []), *draw.choice(calm, 20)]) for bad, e in zip([0, 1] * 1500, [b"a", b"ent", b"ix"] * 1000)]
    rude = toxicity.fit_toxicity(texts, np.array([0.0, 1.0] * 1500))
    scores = toxicity.score_texts(rude, [b"calm tree vilezorum river", b"calm tree river stone", b""])
    assert scores[0] > 0.7 > scores[1]


def test_language_model_scores_add_up(spark, odd_rows):
    tables = lm.Bilinear(np.array([5.0, 3.0, 1.0, 1.0])).tables()
    last, before, total = tables
    assert np.allclose(np.exp(last[:, None, :] + before[None, :, :] - total[:, :, None]).sum(axis=2), 1, atol=1e-4)
    from pyspark.sql import functions as F

    rows = lm.score_texts(odd_rows, "doc_id", "text", F.lit(True), run_folder(spark, "lm")).collect()
    assert len(rows) == len(ODD) and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in rows)


def test_digests_keep_what_texts_share():
    draw = np.random.default_rng(4)
    text, other = (" ".join("".join(draw.choice(list("abcdefghij"), 6)) for _ in range(400)).encode() for _ in range(2))
    ranks = np.arange(digest.LEVELS)
    whole, half, strange, none = digest.digests([text, text[: len(text) // 2] + other[: len(other) // 2], other, b""], ranks)
    assert digest.likeness(whole, whole) == 1 and 0.25 < digest.likeness(whole, half) < 0.8
    assert digest.likeness(whole, strange) < 0.1 and digest.likeness(whole, none) == 0


@pytest.mark.parametrize("n", [34, 400], ids=["short", "long"])
def test_digests_cover_texts_without_white_space(n):
    draw = np.random.default_rng(6)
    text, other = ("".join(map(chr, draw.integers(0x4E00, 0x9FA5, n))) for _ in range(2))  # made-up rows of Chinese characters
    ranks = np.arange(digest.LEVELS)
    whole, start, end, same_start = digest.digests([t.encode() for t in (text, other[0] + text[1:], text[:-1] + other[-1], text[:11] + other[11:])], ranks)
    assert digest.likeness(whole, start) > 0.6 and digest.likeness(whole, end) > 0.6
    assert digest.likeness(whole, same_start) < 0.2


def test_entropy_ranks_of_odd_rows(odd_rows):
    assert sorted(digest.entropy_ranks(odd_rows, "text")) == list(range(digest.LEVELS))
    assert digest.fingerprint_texts(odd_rows, ["doc_id"], ["text"], np.arange(digest.LEVELS)).count() == len(ODD)


def test_rare_languages_are_learnt(spark):
    draw = np.random.default_rng(9)
    letters = {"common": "abcde", "rare": "vwxyz"}
    rows = [(i, " ".join("".join(draw.choice(list(letters[x]), 5)) for _ in range(8)), x) for i, x in enumerate(["common"] * 3000 + ["rare"] * 3)]
    rows += [(None, "mno nom omn", "copies")] * 300  # equal rows without a key
    docs = spark.createDataFrame(rows, "key long, text string, language string")
    model = language.train_language_model(docs, "key", "text", "language", examples=30)
    assert model.languages == ["common", "copies", "rare"]
    found = language.predict_language(docs.where("language != 'common'"), ["language"], "text", model).collect()
    assert all(r["lang_pred"] == r["language"] for r in found)


def test_languages_of_one_script_differ_by_neighbouring_letters(spark):
    draw = np.random.default_rng(10)
    syllables = {"one": ["कख", "गघ"], "two": ["कघ", "गख"]}  # made-up languages with the same letters, equally often
    rows = [(i, " ".join(draw.permutation(syllables[x] * 10)), x) for i, x in enumerate(["one", "two"] * 60)]
    docs = spark.createDataFrame(rows, "key long, text string, language string")
    model = language.train_language_model(docs.where("key < 80"), "key", "text", "language")
    found = language.predict_language(docs.where("key >= 80"), ["language"], "text", model).collect()
    assert all(r["lang_pred"] == r["language"] for r in found)
