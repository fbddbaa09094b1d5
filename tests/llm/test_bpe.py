import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from plover.llm.bpe import Codec, Lexicon, WordTokenizer, compile_lexicon, tokenizer_file, tokens_job


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def made_up_texts():
    rng = random.Random(9)
    pieces = ["The", "don't", "we'LL", "Straße", "ΑΣ", "İx", "é", "日本語", "１２", "3.14", " ", " ", "\x1c", "\x85",
              "🙂", "<|endoftext|>", "<|startoftext|>", "<|", " ", "\n\n", "!!", "x" * 300, "ﬁ", "ͅ", "Å", "_", "​", "'s"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(300)]
    assigned = [chr(c) for c in range(32, 0x2000) if unicodedata.ucd_3_2_0.category(chr(c)) != "Cn"]
    return texts + ["".join(rng.choices(assigned, k=40)) for _ in range(200)]


def test_transducer_finds_each_word_and_no_other():
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 7))).encode(): np.array(rng.choices(range(99), k=rng.randrange(4)), "<u4").tobytes() for _ in range(400)}
    lexicon = Lexicon(compile_lexicon(words))
    asked = [*words, b"", b"abcabcabc", b"z", "é".encode()]
    wanted = [words.get(w) for w in asked]
    assert list(lexicon.find(asked)) == wanted
    assert len(lexicon.final) < len({w[:i] for w in words for i in range(7)}) / 2
    assert list(Lexicon(compile_lexicon({})).find([b"a"])) == [None]


def test_whole_query_agrees_with_the_tokenizers_library(spark, tmp_path, reference):
    texts = [None, "", *made_up_texts()]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in tokens_job(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids), text
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table_and_merging_without_a_lexicon(spark, tmp_path, reference):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert tokens_job(spark, str(tmp_path)).count() == 0
    codec = Codec(WordTokenizer(tokenizer_file()), Lexicon(compile_lexicon({})))
    text = "Unseen words thnterou merge exactly, 2027!"
    assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == reference.encode(text).ids
