"""Test the graph and approximate queries against exact reference implementations in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter

from scholarspark.queries import authors, citations
from tests import brute_force as bf
from tests.support import (
    assert_same_rows,
    run_with_schema_check,
    on_every_input,
    collect_rows,
    run_sql_as_rows,
)


def _get_authors_by_work(sf_dir) -> dict[str, list[str]]:
    return bf.group_by_key(
        (row[bf.KEY], row["person"]) for row in run_sql_as_rows("person_works", sf_dir)
    )


@on_every_input
def test_coauthor_components(spark, sf_dir):
    author_lists = list(_get_authors_by_work(sf_dir).values())
    paper_counts_by_first_author = Counter(coauthors[0] for coauthors in author_lists)
    expected = []
    for members in bf.find_connected_components(author_lists):
        component_stats = {
            "component": min(members),
            "component_persons": len(members),
            "component_papers": sum(
                paper_counts_by_first_author[person] for person in members
            ),
        }
        expected += [component_stats | {"person": person} for person in members]
    assert_same_rows(
        run_with_schema_check(authors.coauthor_components, spark, sf_dir), expected
    )


@on_every_input
def test_author_identity_groups(spark, sf_dir):
    named_authors = [
        row
        for row in run_sql_as_rows("silver_authors", sf_dir)
        if row["given_name"] and row["family_name"]
    ]
    orcids_by_name = bf.group_by_key(
        (row["full_name"].lower(), row["orcid"]) for row in named_authors
    )
    names_by_orcid = bf.group_by_key(
        (row["orcid"], row["full_name"].lower())
        for row in named_authors
        if row["orcid"]
    )
    expected = []
    for names in bf.find_connected_components(
        [*([name] for name in orcids_by_name), *names_by_orcid.values()]
    ):
        orcids = {orcid for name in names for orcid in orcids_by_name[name]} - {None}
        group_stats = {
            "group_name": min(names),
            "group_names": len(names),
            "group_orcids": len(orcids),
            "is_ambiguous": len(orcids) > 1,
        }
        expected += [
            group_stats
            | {"author_name": name, "authorships": len(orcids_by_name[name])}
            for name in names
        ]
    assert_same_rows(
        run_with_schema_check(authors.author_identity_groups, spark, sf_dir), expected
    )


@on_every_input
def test_author_influence_rank(spark, sf_dir):
    expected = bf.compute_random_walk_scores(
        list(_get_authors_by_work(sf_dir).values())
    )
    assert_same_rows(
        run_with_schema_check(authors.author_influence_rank, spark, sf_dir), expected
    )


@on_every_input
def test_communities_cover_all_coauthors_and_have_exact_stats(spark, sf_dir):
    actual = collect_rows(
        run_with_schema_check(authors.coauthor_communities, spark, sf_dir)
    )
    authors_by_work = _get_authors_by_work(sf_dir)
    topics_by_work = bf.group_by_key(
        (row[bf.KEY], row["topic"]) for row in run_sql_as_rows("work_topics", sf_dir)
    )
    works_by_author = bf.group_by_key(
        (person, key)
        for key, coauthors in authors_by_work.items()
        for person in coauthors
    )
    assert sorted(row["person"] for row in actual) == sorted(
        {
            name
            for coauthors in authors_by_work.values()
            if len(coauthors) > 1
            for name in coauthors
        }
    )

    expected = []
    for members in bf.group_by_key(
        (row["community"], row["person"]) for row in actual
    ).values():
        member_counts_by_work = Counter(
            key for person in members for key in works_by_author[person]
        )
        coauthored_member_counts = {
            key: count
            for key, count in member_counts_by_work.items()
            if len(authors_by_work[key]) > 1
        }
        topic_counts = Counter(
            topic for key in member_counts_by_work for topic in topics_by_work[key]
        )
        community_stats = {
            "community": min(members),
            "community_persons": len(members),
            "community_papers": len(member_counts_by_work),
            "internal_share": sum(
                n * (n - 1) / (len(authors_by_work[key]) - 1)
                for key, n in coauthored_member_counts.items()
            )
            / sum(coauthored_member_counts.values()),
            "leading_topics": sorted(
                topic_counts, key=lambda topic: (-topic_counts[topic], topic)
            )[:3],
        }
        expected += [community_stats | {"person": person} for person in members]
    assert_same_rows(actual, expected)


@on_every_input
def test_distinct_author_estimates_are_within_tolerance(spark, sf_dir):
    persons_by_group = bf.group_by_key(
        ((publisher, year), row["person"])
        for row in run_sql_as_rows("person_works", sf_dir)
        for publisher in (row["publisher"], None)
        for year in (row["publication_year"], None)
    )
    actual = collect_rows(
        run_with_schema_check(authors.approx_distinct_authors, spark, sf_dir)
    )
    assert Counter(
        (row["publisher"], row["publication_year"]) for row in actual
    ) == Counter(persons_by_group.keys())
    for row in actual:
        persons = persons_by_group[row["publisher"], row["publication_year"]]
        assert row["authorships"] == len(persons)
        assert abs(row["approx_persons"] - len(set(persons))) <= max(
            2, 0.05 * len(set(persons))
        )


@on_every_input
def test_citation_quantile_estimates_are_within_tolerance(spark, sf_dir):
    works = run_sql_as_rows("silver_works", sf_dir)
    citations_by_publisher = bf.group_by_key(
        (publisher, row["citation_count"])
        for row in works
        for publisher in (row["publisher"], None)
    )
    actual = collect_rows(
        run_with_schema_check(citations.approx_citation_quantiles, spark, sf_dir)
    )
    assert Counter(row["publisher"] for row in actual) == Counter(
        citations_by_publisher.keys()
    )
    for row in actual:
        counts = sorted(citations_by_publisher[row["publisher"]])
        assert (row["paper_count"], row["maximum_citations"]) == (
            len(counts),
            counts[-1],
        )
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in counts
            assert bisect_left(counts, row[name]) <= (quantile + 0.005) * len(counts)
            assert bisect_right(counts, row[name]) >= (quantile - 0.005) * len(counts)
