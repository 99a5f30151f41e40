"""Test trained models against held-out labels and exact algorithms against brute-force references."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from rollmatch.learning import classifier, model, ranker, review_queue, weights
from rollmatch.queries import learned, shared_sql
from rollmatch.schemas import SIGNALS
from rollmatch.sources.tables import read_parquet, read_tables
from tests.helpers import to_multiset, run_sql, table


def test_classifier_outperforms_rule_based_score_without_label_leakage(
    spark, sample_dir, tmp_path
):
    pairs, nicknames = read_tables(spark, sample_dir, "review_pairs", "nicknames")
    result = classifier.classify_pairs(pairs, nicknames, tmp_path / "honest")
    assert result.figures["held_out_pairs"] > 100
    assert result.figures["model_auc"] >= result.figures["score_auc"] - 0.03
    assert result.figures["model_squared_error"] < result.figures["score_error_rate"]

    flipped_pairs = pairs.withColumn(
        "is_match", col("is_match") != model.is_held_out()
    ).repartition(3)
    flipped_result = classifier.classify_pairs(
        flipped_pairs, nicknames, tmp_path / "flipped"
    )
    assert to_multiset(flipped_result.rows.drop("is_match")) == to_multiset(
        result.rows.drop("is_match")
    )


def test_ranker_selects_candidate_per_contact_and_meets_baseline_accuracy(
    spark, sample_dir, tmp_path
):
    tables = read_tables(spark, sample_dir, "contacts", "voters", "nicknames")
    result = ranker.rank_candidates(*tables, tmp_path)
    scored_pairs_sql = shared_sql.scored(shared_sql.candidate_pairs("FROM contacts"))
    ranked_candidates_sql = f"""
        SELECT contact_id, list(sboeid ORDER BY match_strength DESC, sboeid)
        FROM ({scored_pairs_sql}) GROUP BY contact_id"""
    candidates = dict(list(to_multiset(run_sql(sample_dir, ranked_candidates_sql))))
    predictions = {row.contact_id: row for row in result.rows.collect()}
    assert predictions.keys() == candidates.keys()
    for contact_id, row in predictions.items():
        assert row.sboeid in candidates[contact_id] and 0 <= row.confidence <= 1
        assert (
            row.candidate_count == len(set(candidates[contact_id])) <= row.pairs_rated
        )

    true_pairs = set(to_multiset(tables[0].select("contact_id", "contact_boe_id")))
    matchable_ids = {
        contact_id
        for contact_id, voter_id in true_pairs
        if voter_id in candidates.get(contact_id, ())
    }
    test_ids = [
        contact_id for contact_id in matchable_ids if predictions[contact_id].held_out
    ]
    model_accuracy = np.mean(
        [
            (contact_id, predictions[contact_id].sboeid) in true_pairs
            for contact_id in test_ids
        ]
    )
    baseline_accuracy = np.mean(
        [
            (contact_id, candidates[contact_id][0]) in true_pairs
            for contact_id in test_ids
        ]
    )
    assert model_accuracy >= baseline_accuracy - 0.03
    assert list(result.figures.values()) == pytest.approx(
        [len(test_ids), model_accuracy, baseline_accuracy]
    )


def test_ranker_can_prefer_lower_scoring_candidate_without_label_leakage(
    spark, tmp_path
):
    # In each synthetic ZIP, the correct voter has moved and scores 3, while a relative scores 4.
    contacts, voters = [], []
    for i in range(40):
        shared_fields = {
            "lastname": "LEE",
            "rzip5": str(10001 + i),
            "countycode": "24",
            "raddnumber": "9",
        }
        voters.append(
            {
                **shared_fields,
                "sboeid": f"R{i}",
                "firstname": "ANNE",
                "prevaddress": "1 ELM ST",
            }
        )
        voters.append(
            {
                **shared_fields,
                "sboeid": f"Q{i}",
                "firstname": "BO",
                "rstreetname": "ELM",
            }
        )
        contact = {
            "id": i,
            "first_name": "Ann",
            "last_name": "Lee",
            "address1": "1 Elm St",
        }
        contact |= {"zip5": shared_fields["rzip5"], "boe_id": f"R{i}"}
        contacts.append({f"contact_{name}": value for name, value in contact.items()})
    contacts_df = table(spark, "contacts", *contacts)
    voters_df = table(spark, "voters", *voters)
    flipped_df = contacts_df.withColumn(
        "contact_boe_id", expr("concat(if(contact_id % 5 = 0, 'Q', 'R'), contact_id)")
    )

    columns = ("contact_id", "sboeid", "sboeid_by_score", "confidence")
    predictions, flipped_predictions = (
        to_multiset(
            ranker.rank_candidates(df, voters_df, None, tmp_path).rows.select(*columns)
        )
        for df in (contacts_df, flipped_df)
    )
    assert predictions == flipped_predictions
    assert sorted(row[:3] for row in predictions) == [
        (i, f"R{i}", f"Q{i}") for i in range(40)
    ]


def test_unsupervised_probabilities_match_reference_expectation_maximization(
    spark, odd_dir, tmp_path
):
    scored = run_sql(odd_dir, f"FROM ({shared_sql.SCORED_PROPOSALS}) ORDER BY pair_id")
    agreements = np.column_stack([scored[signal].to_numpy() for signal in SIGNALS])
    prior, m, u = 0.1, np.full(7, 0.9), np.full(7, 0.1)

    def compute_posterior():
        joint_match_prob = prior * np.where(agreements, m, 1 - m).prod(axis=1)
        return joint_match_prob / (
            joint_match_prob + (1 - prior) * np.where(agreements, u, 1 - u).prod(axis=1)
        )

    for _ in range(50):
        posterior = compute_posterior()
        estimates = (
            posterior.mean(),
            np.average(agreements, 0, posterior),
            np.average(agreements, 0, 1 - posterior),
        )
        prior, m, u = (np.clip(estimate, 0.001, 0.999) for estimate in estimates)

    tables = read_tables(spark, odd_dir, "review_pairs", "nicknames")
    rows = (
        weights.estimate_unsupervised_probabilities(*tables, tmp_path / "mixture")
        .orderBy("pair_id")
        .collect()
    )
    assert [row.match_probability for row in rows] == pytest.approx(compute_posterior())
    saved_params = {
        row.signal_name: row[1:]
        for row in read_parquet(spark, tmp_path / "mixture").collect()
    }
    assert saved_params == {
        name: pytest.approx((*rates, prior)) for name, *rates in zip(SIGNALS, m, u)
    }


def test_blocking_rules_match_reference_greedy_set_cover(spark, odd_dir):
    agreements_sql = f"""
        SELECT is_match, contact_first_name = voter_first AS first,
            contact_house_num = voter_house_number AS house, contact_last_name = voter_last AS last,
            contact_street_name_clean = nullif(voter_street_name_clean, '') AS street,
            left(contact_zip5, 5) = left(voter_zip, 5) AS zip
        FROM ({shared_sql.standardize_pairs("FROM review_pairs")}) WHERE is_match IS NOT NULL"""
    rows = run_sql(odd_dir, agreements_sql).to_pylist()
    match_count = sum(row["is_match"] for row in rows)
    covered_count = 0
    expected = []
    while True:
        candidate_rules = []
        for field_a, field_b in combinations(
            ["first", "house", "last", "street", "zip"], 2
        ):
            labels = [row["is_match"] for row in rows if row[field_a] and row[field_b]]
            positives = labels.count(True)
            negatives = labels.count(False)
            candidate_rules.append(
                (
                    -Fraction(positives, negatives + 1),
                    field_a,
                    field_b,
                    positives,
                    negatives,
                )
            )
        _, field_a, field_b, positives, negatives = min(candidate_rules)
        if not positives:
            break
        covered_count += positives
        expected.append(
            (
                len(expected) + 1,
                f"{field_a}+{field_b}",
                positives,
                negatives,
                covered_count / match_count,
            )
        )
        rows = [row for row in rows if not (row[field_a] and row[field_b])]
    assert len(expected) > 3
    assert sorted(learned.learn_blocking_rules(spark, odd_dir).collect()) == expected


def test_review_cycles_reduce_held_out_error_without_repeating_pairs(
    spark, sample_dir, tmp_path
):
    pairs, nicknames = read_tables(spark, sample_dir, "review_pairs", "nicknames")
    masked_pairs = pairs.withColumn(
        "is_match", when(model.is_held_out(), col("is_match"))
    )
    reviewed_ids = []

    def label_pairs(batch_df):
        reviewed_ids.extend(row.pair_id for row in batch_df.collect())
        return batch_df.join(pairs, "pair_id").select("pair_id", "is_match")

    for cycles in (1, 3):
        reviewed_df = review_queue.run_review_cycles(
            masked_pairs, nicknames, label_pairs, tmp_path, cycles, count=40
        )
    reviewed_rows = reviewed_df.collect()
    assert len(set(reviewed_ids)) == len(reviewed_ids) == len(reviewed_rows) == 120
    assert not any(row.contact_id % model.HOLD_OUT_EVERY == 0 for row in reviewed_rows)
    error_by_cycle = {row.cycle_no: row.held_out_error for row in reviewed_rows}
    assert error_by_cycle[3] < error_by_cycle[1]
