import random
import re

import pytest

from rotorwatch.llm import licenses, queries
from rotorwatch.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from rotorwatch.llm.licenses import choose_banding, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import rows


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def reference_template_matches(
    text: str, templates=COMMON_LICENSES
) -> dict[int, float]:
    """Return containment scores of at least 0.8 by template index, computed by brute force."""
    text_shingles = shingles(text)
    template_shingles = [shingles(template.text) for template in templates]
    containments = [
        len(shingle_set & text_shingles) / len(shingle_set)
        for shingle_set in template_shingles
    ]
    return {
        i: containment
        for i, containment in enumerate(containments)
        if containment >= 0.8
    }


@pytest.mark.parametrize("probability", [0.9, 0.999, 0.999999])
def test_banding_meets_collision_probability_for_every_chunk_size(probability):
    for size in range(1, licenses.CHUNK_SHINGLES + 1):
        similarity = size / licenses.WINDOW_SHINGLES
        assert (
            choose_banding(size, probability).collision_probability(similarity)
            >= probability
        )


def test_query_matches_brute_force_reference(spark, medium_fleet):
    expected = [
        (
            doc_id,
            sorted(
                COMMON_LICENSES[i].license for i in reference_template_matches(text)
            ),
        )
        for doc_id, text in sorted(
            read_table_rows(medium_fleet, "documents", "doc_id", "text")
        )
    ]
    assert len({name for _, names in expected for name in names}) >= 4
    assert (
        rows(queries.document_licenses(spark, medium_fleet), "doc_id", "licenses")
        == expected
    )


def test_detects_edited_licenses_at_any_offset_with_exact_containment(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "TEMPLATE_CHARS_PER_PASS", 2_500)
    unrelated_templates = [
        template._replace(family=str(i)) for i, template in enumerate(COMMON_LICENSES)
    ]
    rng, texts = random.Random(0), []
    for template in unrelated_templates * 12:
        words = template.text.split()
        for _ in range(rng.randint(0, len(words) // 12)):
            words[rng.randrange(len(words))] = rng.choice(["", "changed", "two more"])
        prefix, suffix = (
            random_text(rng, rng.choice([0, 1, 3, 40, 207])) for _ in range(2)
        )
        texts.append(" ".join([prefix, "\n# ".join(words).upper(), suffix]))

    results = scan_licenses(
        documents(spark, enumerate(texts)), unrelated_templates
    ).collect()
    actual = {
        (row.doc_id, match.template, match.containment)
        for row in results
        for match in row.matches
    }
    expected = {
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_template_matches(text, unrelated_templates).items()
    }
    assert sum(containment < 1 for _, _, containment in expected) > 50
    assert actual <= expected and len(actual) >= 0.995 * len(expected)


def test_handles_related_templates_and_edge_case_rows(cluster):
    template_rows = [
        (100 + i, f"Preface. {template.text} End.")
        for i, template in enumerate(COMMON_LICENSES)
    ]
    notice = "Under the MIT license; all rights reserved"
    notice_rows = [(None, notice), *[(7, notice)] * 2, (8, f"{LONG_TEXT} {notice}")]
    docs_df = with_colliding_columns(
        documents(cluster, [*EDGE_CASE_ROWS, *notice_rows, *template_rows])
    )
    actual = rows(scan_licenses(docs_df), "doc_id", "licenses")
    assert [row for row in actual if row[1]] == [
        *((doc_id, ["All-Rights-Reserved", "MIT"]) for doc_id, _ in notice_rows),
        *((100 + i, [template.license]) for i, template in enumerate(COMMON_LICENSES)),
    ]
    assert sum(not names for _, names in actual) == len(EDGE_CASE_ROWS)


def test_handles_empty_input_and_rejects_short_template(no_docs):
    assert scan_licenses(no_docs).isEmpty()
    with pytest.raises(ValueError, match="under 3 words"):
        scan_licenses(no_docs, [LicenseTemplate("MIT", "MIT", "MIT License")])
