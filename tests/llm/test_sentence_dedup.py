"""Test span deduplication against a sequential reference and on injected duplicate passages."""

import random

import pytest

from ripplewatch.llm import jobs
from ripplewatch.llm.sentence_dedup import SpanRule, remove_repeated_spans
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(99, 63)


def get_deduplicated_texts(spark, texts, rule=SpanRule()):
    deduplicated_df = remove_repeated_spans(documents(spark, enumerate(texts)), rule)
    return [text for _, text in collect_sorted(deduplicated_df)]


def test_three_sentence_spans_match_sequential_reference(cramped):
    rng = random.Random(0)
    choices = ["A a.", "B!", "C c c?", "D.", "E."]
    corpus = [rng.choices(choices, k=rng.randint(0, 9)) for _ in range(60)]
    seen, expected = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            if span in seen:
                duplicate_indices.update(range(start, start + 3))
            seen.add(span)
        expected.append(
            " ".join(s for i, s in enumerate(sentences) if i not in duplicate_indices)
        )
    rule = SpanRule(min_sentences=3, min_words=1)
    assert get_deduplicated_texts(cramped, map(" ".join, corpus), rule) == expected


def test_keeps_only_first_occurrence_of_passage(spark):
    prefix = generate_text(1, 18)
    suffix = generate_text(2, 18)
    reflowed = PASSAGE.replace(" ", " \t ")
    cjk_text = "".join(f"第{i}句话。" for i in range(30))
    cases = [
        (f"Intro. {PASSAGE} End.", f"Intro. {PASSAGE} End."),
        (f"{prefix} {PASSAGE} {suffix}", f"{prefix} {suffix}"),
        (f"First. {reflowed}\nNext line.", "First.\nNext line."),
        (f"Own line.\n{PASSAGE} Last.", "Own line.\nLast."),
        (f" {PASSAGE}\n", ""),
        (f"{generate_text(3, 36)}\n{generate_text(3, 36)}", generate_text(3, 36)),
        ("Yes. No. Thank you.", "Yes. No. Thank you."),
        ("Yes. No. Thank you.", "Yes. No. Thank you."),
        (cjk_text, cjk_text),
        (f"开头。{cjk_text}结尾。", "开头。结尾。"),
    ]
    assert get_deduplicated_texts(spark, [text for text, _ in cases]) == [
        text for _, text in cases
    ]


def test_removes_unpunctuated_passage_within_sentence(spark):
    passage = PASSAGE.replace(".", "")
    texts = [
        f"{generate_text(i, 30)} and so {passage} as well. {generate_text(-i, 30)}"
        for i in range(1, 9)
    ]
    texts[-1] = f"{generate_text(50, 400_000)} {texts[-1]}"
    deduplicated = get_deduplicated_texts(spark, texts)
    assert passage in deduplicated[0] and not any(
        passage in text for text in deduplicated[1:]
    )
    assert all(
        text.startswith(generate_text(i, 30))
        for i, text in enumerate(deduplicated[:-1], 1)
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_removes_entire_long_passage_regardless_of_sentence_and_line_breaks(
    request, session
):
    def generate_unpunctuated_words(seed, n_words):
        return generate_text(seed, n_words).replace(".", "").split()

    texts, expected = [], []
    for i, n_words in enumerate([50, 51, 52, 56] * 8):
        # The passage contains only one complete sentence, and its duplicate may be rewrapped.
        words = generate_unpunctuated_words(i, n_words)
        passage = " ".join(
            word + "." * (pos in (15, 35)) for pos, word in enumerate(words)
        )
        duplicate = passage.replace(" ", "\n", i // 4)
        texts += [
            f"a{i} {passage} b{i}.",
            f"c{i} {duplicate} d{i}.",
            generate_text(100 + i, 80),
        ]
        expected += [texts[-3], f"c{i} d{i}." if n_words > 50 else texts[-2], texts[-1]]
    repeated_passage = " ".join(generate_unpunctuated_words(200, 51))
    texts.append(f"Once {repeated_passage} twice {repeated_passage} done.")
    expected.append(f"Once {repeated_passage} twice done.")
    assert get_deduplicated_texts(request.getfixturevalue(session), texts) == expected


def test_duplicate_text_with_few_distinct_words_becomes_empty(spark):
    # Synthetic low-quality text: no punctuation, and one to three distinct words per document.
    rng = random.Random(0)
    vocabularies = [[f"w{i}x{j}" for j in range(1 + i % 3)] for i in range(12)]
    texts = [" ".join(rng.choices(words, k=300)) for words in vocabularies]
    deduplicated = get_deduplicated_texts(
        spark, texts + texts + [" ".join(text.split()[100:151]) for text in texts]
    )
    assert all(deduplicated[:12]) and deduplicated[12:] == [""] * 24


def test_handles_edge_case_rows_ids_and_conflicting_columns(spark):
    rows = [
        (7, PASSAGE),
        (7, PASSAGE),
        (8, PASSAGE),
        (None, PASSAGE),
        *enumerate(EDGE_CASE_TEXTS * 2, 9),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected_df = with_conflicting_columns(
        documents(spark, [*rows[:2], (8, ""), (None, ""), *rows[4:]])
    )
    result_df = remove_repeated_spans(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(result_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
    assert remove_repeated_spans(docs_df.limit(0)).collect() == []


def test_job_strips_duplicates_and_leaves_most_documents_unchanged(spark, medium_dir):
    texts = collect_sorted(
        jobs.read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    rows = collect_sorted(jobs.repeated_span_removal(spark, medium_dir))
    seen = set()
    for (_, before), (_, after, n_removed) in zip(texts, rows, strict=True):
        assert (n_removed == 0) == (after == before)
        if before in seen and len(set(before.split())) > 50:
            assert len(after.split()) < SpanRule.min_words
        seen.add(before)
    assert 0.7 < sum(row[2] == 0 for row in rows) / len(rows) < 0.95


def test_job_leaves_no_51_word_window_shared_between_documents(spark, medium_dir):
    doc_id_by_hash = {}
    for doc_id, text, _ in collect_sorted(
        jobs.repeated_span_removal(spark, medium_dir)
    ):
        words = text.split()
        for start in range(len(words) - 50):
            assert (
                doc_id_by_hash.setdefault(
                    hash(tuple(words[start : start + 51])), doc_id
                )
                == doc_id
            )


def test_default_rule_matches_sequential_reference(spark):
    rng = random.Random(1)
    sentences = [
        generate_text(i, rng.randint(2, 24)).replace(".", "") + "." for i in range(40)
    ]
    # Each document is an excerpt of one source text, cut mid-sentence and wrapped in marker words.
    words = " ".join(sentences).split()
    starts = (rng.randrange(len(words)) for _ in range(40))
    corpus = [
        [f"A{pos}", *words[pos : pos + rng.randint(20, 90)], f"Z{pos}."]
        for pos in starts
    ]
    seen, expected = set(), []
    for doc_words in corpus:
        boundaries = [
            0,
            *(i + 1 for i, word in enumerate(doc_words) if word.endswith(".")),
        ]
        candidates = [
            ("window", start, start + 51) for start in range(len(doc_words) - 50)
        ]
        for i, start in enumerate(boundaries):
            candidates += [
                ("span", start, stop)
                for stop in boundaries[i + 2 :]
                if stop - start >= 25
            ][:1]
        duplicate_indices = set()
        for kind, start, stop in candidates:
            if (kind, *doc_words[start:stop]) in seen:
                duplicate_indices.update(range(start, stop))
            seen.add((kind, *doc_words[start:stop]))
        expected.append(
            " ".join(
                word for i, word in enumerate(doc_words) if i not in duplicate_indices
            )
        )
    assert (
        get_deduplicated_texts(spark, map(" ".join, corpus))
        == expected
        != list(map(" ".join, corpus))
    )
