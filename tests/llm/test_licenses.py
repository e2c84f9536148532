import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
)
from tidegate.llm.license_templates import TEMPLATES, Template
from tidegate.llm.license_texts import FULL_TEXTS
from tidegate.llm.licenses import scan_licenses


def collect_license_matches(spark, texts, *args):
    return scan_licenses(documents(spark, texts), *args).orderBy("doc_id").collect()


def test_every_template_matches_its_own_license(spark):
    results = collect_license_matches(spark, [template.text for template in TEMPLATES])
    assert [(row.license, row.dice) for row in results] == [
        (template.license, 1) for template in TEMPLATES
    ]


def test_detects_embedded_license_notices(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    header = textwrap.indent(
        textwrap.fill(f"Copyright 2020 A. Person. {mit_text}", 60), " * "
    )
    cases = {
        f"{generate_prose(1)}\nReleased under the MIT License.\n{generate_prose(2)}": "MIT",
        f"{generate_prose(3)} LICENCED UNDER THE APACHE LICENCE v2. {generate_prose(4)}": "Apache-2.0",
        f"{generate_prose(5, 20_000)}\r\nLicensed under CC BY-NC 4.0 (https://example.org/by-nc)": "CC-BY-NC-4.0",
        f"/*\n{header}\n */\n{generate_prose(6, 500)}": "MIT",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "My driving license was released under the counter.": None,
        generate_prose(7): None,
    }
    assert [row.license for row in collect_license_matches(spark, cases)] == list(
        cases.values()
    )


def get_longest_template_text(license_id):
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def test_detects_multi_paragraph_license_before_longer_body(spark):
    bsd_2, bsd_3 = (
        re.sub(r"(?=\d\. )", "\n\n", get_longest_template_text(f"BSD-{count}-Clause"))
        for count in (2, 3)
    )
    # The company name is fictional.
    custom_bsd_3 = bsd_3.replace("the copyright holder", "Example Widgets")
    results = collect_license_matches(
        spark,
        [
            f"{bsd_2}\n\n{generate_prose(1, 900)}",
            f"{generate_prose(2)}{bsd_2}{generate_prose(3, 900)}",
            f"{custom_bsd_3}{generate_prose(4, 900)}",
        ],
    )
    assert [[match.license for match in row.matches] for row in results] == [
        ["BSD-2-Clause"]
    ] * 2 + [["BSD-3-Clause"]]
    assert [(row.dice, row.matches[0].passage.strip()) for row in results[:2]] == [
        (1, bsd_2.strip())
    ] * 2


def test_detects_embedded_full_license_texts(spark):
    results = collect_license_matches(
        spark,
        [
            f"{generate_prose(1, 4000)}\n{text}\n{generate_prose(2)}"
            for text in FULL_TEXTS.values()
        ],
    )
    assert [(row.license, row.dice) for row in results] == [
        (license_id, 1) for license_id in FULL_TEXTS
    ]
    [dual_license_row] = collect_license_matches(
        spark, [FULL_TEXTS["LGPL-3.0"] + FULL_TEXTS["CC0-1.0"]]
    )
    assert {"CC0-1.0", "LGPL-3.0"} == {
        match.license for match in dual_license_row.matches if match.dice == 1
    }


def test_line_span_scores_match_brute_force(spark):
    rng = random.Random(0)
    words = ["a" * size for size in range(1, 8)]
    template_words = rng.choices(words, k=25)

    def compute_best_dice(text):
        lines = text.split("\n")
        template_bigrams = set(pairwise(template_words))
        span_bigrams = (
            set(pairwise(" ".join(lines[slice(*bounds)]).split()))
            for bounds in combinations(range(len(lines) + 1), 2)
        )
        dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        return dice if dice >= 0.8 else None

    def generate_noisy_text():
        sampled_words = [word for word in template_words if rng.random() < 0.9]
        padded_words = [
            *rng.choices(words, k=rng.randrange(30)),
            *sampled_words,
            *rng.choices(words, k=rng.randrange(30)),
        ]
        return "".join(
            word + rng.choice([" ", " ", " ", "\n", "\n\n"]) for word in padded_words
        )

    texts = [generate_noisy_text() for _ in range(150)]
    results = collect_license_matches(
        spark, texts, [Template("L", "any", " ".join(template_words))]
    )
    assert [row.dice for row in results] == list(map(compute_best_dice, texts))


def test_each_license_is_listed_once_with_its_passage(spark):
    [row] = collect_license_matches(
        spark,
        [
            "Released under the MIT License\nAll rights reserved\nLicensed under the MIT License now"
        ],
    )
    assert [(match.family, match.passage) for match in row.matches] == [
        ("permissive", "Released under the MIT License"),
        ("restricted", "All rights reserved"),
    ]


@pytest.mark.parametrize("least_dice", [0.4, 0.8])
def test_pruned_search_matches_brute_force(spark, least_dice):
    rng = random.Random(0)
    words = [*("a" * size for size in range(1, 9)), "é" * 9, "7", "123456789"]
    templates = [
        Template(f"L{i:02}", "any", " ".join(rng.choices(words, k=i)))
        for i in range(2, 20)
    ]

    def perturb_text(text):
        sampled_words = [word for word in text.split() if rng.random() < 0.9]
        return " ".join(sampled_words + rng.choices(words, k=rng.randrange(6)))

    def find_best_match(text):
        text_bigrams = set(pairwise(text.split()))
        template_bigrams = (
            set(pairwise(template.text.split())) for template in templates
        )
        scores = [
            2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams))
            for bigrams in template_bigrams
        ]
        return (
            (templates[scores.index(max(scores))].license, max(scores))
            if max(scores) >= least_dice
            else (None, None)
        )

    texts = [perturb_text(template.text) for template in templates for _ in range(15)]
    assert [
        (row.license, row.dice)
        for row in collect_license_matches(spark, texts, templates, least_dice)
    ] == list(map(find_best_match, texts))


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved."),
        (None, "All rights reserved."),
        (50, "license"),
    ]
    result_df = scan_licenses(documents(spark, rows, matches=1, license=2, passage=3))
    assert (
        sorted((len(row.matches), row.passage) for row in result_df.collect())
        == [(0, 3)] * 10 + [(1, 3)] * 2
    )
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "hashpartitioning", "Join")
    )
    assert collect_license_matches(spark, []) == []
