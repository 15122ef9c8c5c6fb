from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fraudlens.llm.quality_rules import fit_rules, judge_documents, text_statistics


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), sum(a == b for a, b in zip(words, words[1:], strict=False)))


# Made-up texts.
@pytest.mark.parametrize("text", [
    None, "", " \n\t", "one", "a b c d e", "a b c d e f a b c d e", "a a a a a a a", "x y " * 40, "a b é\x85ü\n\na b é\x85ü\r\nz\vq",
    "l1\nl1 \nl1\n\n\nl2\nl1", "# $5 | <b> & * 100%", "p q r s t u v p q r s t w q r s t u v end", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 x 5 6 7 8 9 1",
])
def test_statistics_equal_plain_counts(text):
    assert tuple(text_statistics(text)) == counted(text)


def test_fixed_rules():
    ten = "a b c d e f g h i j"
    assert not text_statistics(ten).base_failed and text_statistics(ten[:-2]).base_failed
    spread = " ".join(f"w{i}" for i in range(40))
    assert not text_statistics(f"a b c d e {spread} a b c d e").base_failed  # exactly a fifth
    assert text_statistics(f"a b c d e {spread[4:]} a b c d e").base_failed


def test_held_out_accuracy(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    judged = judge_documents(docs, labels, ~held_out, keep=["doc_id"]).where(held_out).join(labels, "doc_id")
    good, kept_good, poor, kept_poor = judged.selectExpr(
        "count_if(quality = 1 AND NOT base_failed)", "count_if(quality = 1 AND kept)", "count_if(quality = 0)", "count_if(quality = 0 AND kept)").first()
    assert kept_good >= 0.97 * good and kept_poor <= 0.15 * poor


def test_odd_rows(spark, odd_docs, odd_labels, no_docs):
    judged = judge_documents(odd_docs, odd_labels).collect()
    assert len(judged) == odd_docs.count() and "n_words" in judged[0].asDict()
    texts = [r["text"] for r in odd_docs.collect()]
    assert sorted(r["n_words"] for r in judged) == sorted(text_statistics(t).n_words for t in texts)
    assert all(not r["kept"] for r in judged if r["base_failed"])
    assert judge_documents(no_docs, odd_labels).count() == 0
    assert [r["kept"] == (not r["base_failed"]) for r in judge_documents(odd_docs, odd_labels.where("false")).collect()] == [True] * len(judged)


def test_one_kind_of_label_leaves_the_fixed_rules():
    model = fit_rules(["a b c d e f g h i j k"] * 3, [1, 1, 1])
    assert list(model.keeps([text_statistics("# " * 4 + "a b c d e f g"), text_statistics("short")])) == [True, False]
    assert model.keeps([]).shape == (0,)


def test_all_labelled_documents_count(spark):
    # Made-up texts; poor ones tend to have more symbols.
    rows = [(i, " ".join(f"w{i * k}" for k in range(12)) + " #" * (i % 7 if i < 900 else i % 4), int(i >= 900)) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, quality INT").repartition(3)
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(table.drop("quality"), table.drop("text"), keep=["doc_id"]).collect()}
    model = fit_rules([r[1] for r in rows], [r[2] for r in rows])
    assert [kept[r[0]] for r in rows] == list(model.keeps([text_statistics(r[1]) for r in rows]))
    assert 0 < sum(kept.values()) < len(rows)
