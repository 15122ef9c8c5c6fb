from __future__ import annotations

import random

import numpy as np
import pytest

from fraudlens.llm.token_counts import count_document_tokens, read_token_blocks

SEPARATOR = 50_000


def plain_counts(tokens: list[int]) -> list[tuple[int, int, int]]:
    found, start = [], 0
    for at, token in enumerate([*tokens, SEPARATOR]):
        if token == SEPARATOR:
            if at < len(tokens) or at > start:
                found.append((len(found), start, at - start))
            start = at + 1
    return found


@pytest.mark.parametrize("token_type", [">u2", "<u4"])
def test_documents_across_blocks(spark, tmp_path, token_type):
    draw, want = random.Random(2), {}
    files = {"ends-open": [5] * 40, "only-separators": [SEPARATOR] * 9, "empty": [], "one": [SEPARATOR]}
    files |= {f"file-{i}": [draw.choice([1, 2, 3, SEPARATOR]) for _ in range(draw.randrange(1, 99))] for i in range(12)}
    files["long-document"] = [1] * 100 + [SEPARATOR] + [2] * 77 + [SEPARATOR]
    for name, tokens in files.items():
        np.array(tokens, token_type).tofile(tmp_path / name)
        want |= {(name, d): (s, n) for d, s, n in plain_counts(tokens)}
    blocks = read_token_blocks(spark, str(tmp_path), token_type, block_tokens=8)
    counts = count_document_tokens(blocks.repartition(5), SEPARATOR, token_type).collect()
    assert {(r["file"].rsplit("/", 1)[1], r["document"]): (r["start"], r["n_tokens"]) for r in counts} == want
    assert len(counts) == len(want)


def test_file_that_ends_within_an_id(spark, tmp_path):
    (tmp_path / "broken").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within a token id"):
        read_token_blocks(spark, str(tmp_path)).collect()
