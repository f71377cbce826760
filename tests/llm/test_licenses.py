from itertools import pairwise
from random import Random

import pytest

from rentyield.llm.license_templates import TEMPLATES, LicenseTemplate
from rentyield.llm.licenses import label_documents, scan_licenses
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, plain_words
from tests.support import assert_same_rows, collect_as_map


def test_candidate_filters_keep_all_matching_blocks(spark):
    rng = Random(14)

    def make_skewed_text(length):
        return " ".join(f"w{int(rng.random() ** 2 * 40)}" for _ in range(length))

    template_specs = [
        (1, 100),
        (2, 100),
        (3, 100),
        (6, 80),
        (8, 50),
        (12, 70),
        (20, 75),
        (30, 90),
    ]
    templates = [
        LicenseTemplate(
            f"t{length}", make_skewed_text(length), percent, literal=length < 4
        )
        for length, percent in template_specs
    ]
    template_specs = [(1, 100), (2, 100), (5, 50), (12, 25)]
    templates += [
        LicenseTemplate(
            f"p{size}", make_skewed_text(size), percent, size < 4, paired=True
        )
        for size, percent in template_specs
    ]
    texts = [make_skewed_text(rng.randint(0, 120)) for _ in range(60)]

    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        for template in templates:
            phrase = plain_words(template.text)
            stride = next(size for size in (8, 16, 32) if size >= len(phrase))
            for start in range(0, len(words), stride):
                block = words[start : start + 2 * stride]
                to_tokens = pairwise if template.paired and len(phrase) > 1 else iter
                n_shared_tokens = len(set(to_tokens(block)) & set(to_tokens(phrase)))
                n_template_tokens = len(set(to_tokens(phrase)))
                match_positions = [
                    start + offset
                    for offset in range(stride * template.literal)
                    if block[offset:][: len(phrase)] == phrase
                ]
                if 100 * n_shared_tokens >= template.percent * n_template_tokens:
                    expected.append(
                        (
                            doc_id,
                            template.label,
                            start,
                            start + len(block),
                            n_shared_tokens / n_template_tokens,
                            match_positions,
                        )
                    )
    assert len({row[1] for row in expected}) >= 11
    scan = scan_licenses(make_corpus(spark, enumerate(texts)), templates)
    assert_same_rows(scan.matches.drop("row", "template"), expected)


def test_detects_license_names_and_reworded_notices_among_edge_case_rows(spark):
    (notice,) = (template.text for template in TEMPLATES if template.label == "bsd")
    rows = [
        (10, "UNDER the\nMIT-License; cc by nc, cc-by-nc"),
        (10, "UNDER the\nMIT-License; cc by nc, cc-by-nc"),
        (11, "The MIT license is what it comes under."),
        (12, notice.replace("binary", "compiled").replace("retain", "keep")),
        (13, f"{LONG_TEXT} Apache License, Version 2.0"),
        (14, "Er kam mit der License. Apache license version 20"),
    ]
    n_distinct = len(set(plain_words(notice)))
    expected = [
        (doc_id, len(plain_words(text)), 0, None, None, "", "", 0)
        for doc_id, text in [*EDGE_CASE_ROWS, rows[-1]]
    ]
    expected += [
        *[(10, 10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1)] * 2,
        (11, 8, 0, None, None, "", "mit", 1),
        (
            12,
            len(plain_words(notice)),
            0,
            None,
            None,
            "",
            "bsd",
            (n_distinct - 2) / n_distinct,
        ),
        (13, 250_005, 1, 250_000, 250_000, "apache-2", "apache-2", 1),
    ]
    assert_same_rows(
        label_documents(scan_licenses(make_corpus(spark, EDGE_CASE_ROWS + rows))),
        expected,
    )


def test_short_license_names_require_adjacent_words(spark):
    labels_by_text = {
        "GNU Lesser General Public License, version 2.1": "lgpl",
        "GNU General Public License version 3, see section 2": "gpl-3",
        "Licensed CC BY-NC-SA 4.0": "cc-by-nc",
        "Sent by Anna, cc Tom, Acme SA": "",
        "All seats are reserved for human rights observers": "",
        "reserved: all rights": "",
        "reserved": "",
        "All rights reserved. CC BY-SA": "all-rights-reserved,cc-by-sa",
    }
    result_df = label_documents(
        scan_licenses(make_corpus(spark, enumerate(labels_by_text)).coalesce(1))
    )
    assert collect_as_map(result_df, "doc_id", "labels") == dict(
        enumerate(labels_by_text.values())
    )


def test_empty_corpus_has_no_licenses(spark):
    assert label_documents(scan_licenses(make_corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="each with a word"):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("blank", "...")])
