"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter
from itertools import combinations, product

import pytest

from tests.brute_force.tables import Tables, group_rows, sort_rows
from tests.builders import SiteBuilder, time_at
from tests.compare import assert_dataframes_equal, collect_rows
from threadlake.plans import answer_reports, comment_reports


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write tables whose cardinality is too high for any of the sketches to be exact."""
    site = SiteBuilder()
    for i in range(120_000):
        name = f"busy{i % 300 % 17}" if i % 25 == 0 else f"name{i % 70_001}"
        comment = dict(
            comment_id=str(i), author_name=name, published_at=time_at(days=i % 40)
        )
        site.record("comment", **comment, collection=f"comments_of_topic_{i % 3}")
        if i % 2:
            site.record(
                "answer",
                answer_id=str(i),
                published_at=time_at(),
                agree_count=i**2 % 99_991,
            )
    return site.write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(
    params=["sample_tables", "awkward_tables", "crowded_tables", "empty_tables"]
)
def folder(request):
    return request.getfixturevalue(request.param)


def get_publish_month(row):
    return row["published_at"].date().replace(day=1)


def test_distinct_commenters(spark, folder):
    names_by_group = {}
    for row in Tables(folder)["comment_records"]:
        if row["author_name"] is not None and row["published_at"]:
            for group_key in product(
                [row["collection"], None], [get_publish_month(row), None]
            ):
                names_by_group.setdefault(group_key, []).append(row["author_name"])
    estimates = comment_reports.approx_distinct_commenters(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == Counter(names_by_group.keys())
    for collection, month, record_count, commenter_count in estimates:
        assert record_count == len(names_by_group[collection, month])
        assert commenter_count == pytest.approx(
            len(set(names_by_group[collection, month])), rel=0.05, abs=2
        )


def test_merges_new_batch_into_stored_sketches(spark, tmp_path):
    for batch in ("abc", "bcd"):
        site = SiteBuilder()
        for name in batch:
            site.record("comment", author_name=name, published_at=time_at())
        input_dir = site.write(tmp_path / batch)
        estimates_df = comment_reports.approx_distinct_commenters(
            spark, input_dir, f"{tmp_path}/out"
        )
    assert {(row.records, row.commenters) for row in estimates_df.collect()} == {(6, 4)}


def test_audience_overlap(spark, folder):
    audiences = {}
    for row in Tables(folder)["comment_records"]:
        if row["collection"].startswith("comments_of_topic_") and row[
            "author_name"
        ] not in (None, "匿名用户"):
            audiences.setdefault(row["collection"], set()).add(row["author_name"])
    estimates = comment_reports.approx_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for a, b, approx_union, approx_intersection in estimates:
        exact_union = len(audiences[a] | audiences[b])
        exact_intersection = len(audiences[a] & audiences[b])
        assert 0 <= approx_intersection <= approx_union
        assert [approx_union, approx_intersection] == pytest.approx(
            [exact_union, exact_intersection], abs=max(3, 0.05 * exact_union)
        )


def test_heavy_commenters(spark, folder):
    counts = Counter(
        row["author_name"] for row in Tables(folder).current("comment").values()
    )
    del counts[None]
    heavy_hitters = comment_reports.approx_heavy_commenters(spark, folder).collect()
    total = counts.total()
    assert {name for name in counts if counts[name] > 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for name, approx_count, total_comments in heavy_hitters:
        assert total_comments == total and counts[name] >= 0.001 * total
        assert abs(approx_count - counts[name]) <= math.ceil(0.001 * total)


def test_vote_quantiles(spark, folder):
    votes_by_month = {}
    for row in Tables(folder).current("answer").values():
        if row["published_at"] and row["agree_count"] is not None:
            votes_by_month.setdefault(get_publish_month(row), []).append(
                row["agree_count"]
            )
    estimates = answer_reports.approx_vote_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (m, len(v)) for m, v in votes_by_month.items()
    )
    for month, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                value
                in sorted(votes_by_month[month])[max(min_rank - 1, 0) : max_rank + 1]
            )


def test_review_sample_is_weighted_and_unbiased(spark, larger_tables):
    answers_by_question = group_rows(
        Tables(larger_tables).current("answer").values(), "question_id"
    )
    answers_by_question.pop(None, None)
    sampled_rows = collect_rows(answer_reports.review_sample(spark, larger_tables))
    assert len(group_rows(sampled_rows, "answer_id")) == len(sampled_rows)
    assert Counter(
        (row["question_id"], row["population"], row["weight"]) for row in sampled_rows
    ) == {
        (question_id, len(rows), len(rows) / min(len(rows), 10)): min(len(rows), 10)
        for question_id, rows in answers_by_question.items()
    }
    for column in ("answer_id", "record_id"):
        percentile_ranks = {
            row["answer_id"]: (rank + 0.5) / len(rows)
            for rows in answers_by_question.values()
            for rank, row in enumerate(sort_rows(rows, column))
        }
        mean_rank = sum(
            percentile_ranks[row["answer_id"]] for row in sampled_rows
        ) / len(sampled_rows)
        assert abs(mean_rank - 0.5) < 1.5 / math.sqrt(len(sampled_rows))


def test_review_sample_depends_on_seed_not_row_order(spark, site, tmp_path):
    for i in range(50):
        site.record("answer", answer_id=str(i), question_id="1" if i else None)
    baseline_df = answer_reports.review_sample(spark, site.write(tmp_path / "forwards"))
    site.rows["answer_records"].reverse()
    reversed_dir = site.write(tmp_path / "backwards")
    assert_dataframes_equal(
        answer_reports.review_sample(spark, reversed_dir), baseline_df
    )
    assert (
        not answer_reports.review_sample(spark, reversed_dir, seed=1)
        .subtract(baseline_df)
        .isEmpty()
    )
