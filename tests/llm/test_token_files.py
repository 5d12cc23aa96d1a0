"""Token files give back every id, in order and by place."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from hirelake.llm import reports, token_files
from hirelake.llm.token_files import TokenCodes


def test_codes_give_any_number():
    rng = np.random.default_rng(4)
    for n in (0, 1, 63, 64, 65, 5000):
        numbers = rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)
        codes = TokenCodes(TokenCodes.pack(numbers))
        assert len(codes) == n
        places = rng.permutation(n)
        assert codes[places].tolist() == numbers[places].tolist()
    assert TokenCodes(TokenCodes.pack(np.array([255, 256, 2**32 - 1])))[np.array([2, 0, 1, 2])].tolist() == [
        2**32 - 1, 255, 256, 2**32 - 1]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 300)
    rng = random.Random(8)
    texts = [None, "", " \n ", "<|endoftext|>", "ünï çødé 中文 🙂", "word " * 900]
    texts += [" ".join(rng.choices(["alpha", "beta", "gamma", "delta's", "42"], k=rng.randint(1, 80))) for _ in range(60)]
    rows = [(i * 7 % 66, text, 1, "x") for i, text in enumerate(texts)]
    rows += [(7, texts[1], 1, "x"), (None, "no id", 1, "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, codes string")
    (tmp_path / "in").mkdir()
    docs.write.parquet(str(tmp_path / "in" / "documents.parquet"))

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, every = [], []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, len(every), len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        every += ids
    out = str(tmp_path / "out")
    got = [tuple(r) for r in reports.token_files_report(spark, str(tmp_path / "in"), out=out).collect()]
    assert sorted(got, key=lambda r: r[1]) == want

    places = rng.sample(range(len(every)), 200) + [0, len(every) - 1]
    asked = spark.createDataFrame([(p,) for p in [*places, places[0], -1, len(every), 10**12]], "place long")
    found = {r.place: r.id for r in token_files.tokens_at(spark, out, asked).collect()}
    assert found == {p: every[p] for p in places}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "none"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0
