"""Validate estimates and models against brute-force results computed with pandas."""

import numpy as np
import pandas as pd
import pytest

from paymart.analytics import channel_model, flows, profiles, queries
from paymart.analytics.ticket_model import FEATURES, predict_log_tickets
from paymart.crosscheck import statement
from paymart.model import PLACEHOLDERS, PROFILE, PROFILE_SOURCES, REGIONS
from paymart.plans import silver
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.samples import make_raw_extract, make_raw_row

PROFILE_COLUMNS = list(PROFILE_SOURCES.values())


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def clean(data_dir):
    with connect_duckdb(data_dir) as connection:
        pdf = connection.sql(statement("clean_rows")).df()
    return pdf.fillna({"pag_pfpj": "NOT INFORMED", "rec_pfpj": "NOT INFORMED"}).astype(
        {"quantidade": float}
    )


@pytest.fixture(scope="module")
def priced(clean):
    return clean.query("valor > 0 and quantidade > 0").eval(
        "ticket = valor / quantidade"
    )


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


class TestSketches:
    def test_distinct_profile_estimates_are_within_five_percent(
        self, spark, data_dir, clean
    ):
        groups = dict(list(clean.groupby("anomes"))) | {"ALL": clean}
        estimates = collect_rows(queries.approx_distinct_profiles(spark, data_dir))
        assert sorted(period for period, _, _ in estimates) == sorted(groups)
        for period, row_count, estimate in estimates:
            assert row_count == len(groups[period])
            assert estimate == pytest.approx(
                len(groups[period].drop_duplicates(PROFILE_COLUMNS)), rel=0.05, abs=2
            )

    def test_finds_all_frequent_profiles_with_counts_within_tolerance(
        self, spark, data_dir, clean
    ):
        counts = clean.value_counts(PROFILE_COLUMNS)
        result = table(queries.approx_frequent_profiles(spark, data_dir)).set_index(
            list(PROFILE)
        )
        assert set(counts[counts >= 0.001 * len(clean)].index) <= set(result.index)
        assert set(result.index) <= set(counts[counts >= 0.0005 * len(clean)].index)
        assert set(result.total_rows) == {len(clean)}
        for profile, estimate in result.estimated_rows.items():
            assert estimate == pytest.approx(counts[profile], abs=0.0005 * len(clean))

    def test_quantiles_are_observed_values_within_rank_error(
        self, spark, data_dir, priced
    ):
        groups = {
            key: np.sort(group.ticket)
            for key, group in priced.groupby(["anomes", "natureza"])
        }
        estimates = collect_rows(queries.approx_ticket_quantiles(spark, data_dir))
        assert sorted(row[:2] for row in estimates) == sorted(groups)
        for period, nature, count, *values in estimates:
            tickets = groups[period, nature]
            assert count == len(tickets)
            for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
                ranks = (
                    np.flatnonzero(np.isclose(tickets, value, rtol=1e-12, atol=0)) + 1
                )
                assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1

    def test_empty_input(self, spark):
        empty_df = silver.clean_extract(make_raw_extract(spark))
        assert collect_rows(
            profiles.estimate_distinct_profiles(
                profiles.build_period_sketches(empty_df)
            )
        ) == [("ALL", 0, 0)]
        assert collect_rows(profiles.find_frequent_profiles(empty_df)) == []


def test_sample_weights_sum_to_stratum_size(spark, data_dir, clean):
    sizes = clean.groupby(["anomes", "pag_regiao"]).size()
    sampled_strata = table(queries.audit_sample(spark, data_dir)).groupby(
        ["anomes", "pag_regiao"]
    )
    assert sampled_strata.size().to_dict() == sizes.clip(upper=20).to_dict()
    assert sampled_strata.stratum_rows.max().to_dict() == sizes.to_dict()
    assert sampled_strata.weight.sum().to_dict() == pytest.approx(sizes.to_dict())


class TestFlows:
    def test_pagerank_scores_are_stationary(self, spark, data_dir, clean):
        scores = {
            (region, age): score
            for region, age, score in collect_rows(
                queries.segment_flow_rank(spark, data_dir)
            )
        }
        totals = clean.groupby(list(flows.CORRIDOR)).valor.sum()
        assert set(scores) == {key[:2] for key in totals.index} | {
            key[2:] for key in totals.index
        }

        positive_flows = totals[totals > 0]
        inflows = dict.fromkeys(scores, 0.0)
        for key, transition_prob in (
            positive_flows / positive_flows.groupby(level=[0, 1]).transform("sum")
        ).items():
            inflows[key[2:]] += 0.85 * scores[key[:2]] * transition_prob
        teleport_prob = (1 - sum(inflows.values())) / len(scores)
        assert scores == pytest.approx(
            {segment: inflow + teleport_prob for segment, inflow in inflows.items()},
            rel=1e-9,
        )

    def test_allocation_matches_iterative_reference(self, spark, data_dir, clean):
        region_index = {region: index for index, region in enumerate(REGIONS)}
        expected = []
        for period, group in clean[
            clean.anomes.str.fullmatch(r"\d{4}(0[1-9]|1[0-2])")
        ].groupby("anomes"):
            sums = np.zeros((6, 6))
            indices = [
                group[column].map(region_index).fillna(5).astype(int)
                for column in ("pag_regiao", "rec_regiao")
            ]
            np.add.at(sums, tuple(indices), group.quantidade.fillna(0))
            sums = sums.clip(min=0)
            estimate = known = sums[:5, :5]
            for _ in range(5000):
                payer_factor = sums[:5, 5:] / estimate.sum(axis=1, keepdims=True)
                receiver_factor = sums[5, :5] / estimate.sum(axis=0)
                estimate = known + estimate * (
                    payer_factor + receiver_factor + sums[5, 5] / estimate.sum()
                )
            for i, j in np.argwhere(known):
                expected.append(
                    (
                        period,
                        REGIONS[i],
                        REGIONS[j],
                        int(known[i, j]),
                        float(estimate[i, j]),
                    )
                )
        assert_rows_equal(queries.unknown_region_allocation(spark, data_dir), expected)

    def test_corridors_are_assigned_to_nearest_centroid(self, spark, data_dir, clean):
        sums = clean.groupby([*flows.CORRIDOR, "finalidade"]).quantidade.sum()
        purpose_counts = sums[sums > 0].unstack(fill_value=0)
        top_shares = purpose_counts[purpose_counts.sum().nlargest(6).index].div(
            purpose_counts.sum(axis=1), axis=0
        )
        features = top_shares.assign(rest=1 - top_shares.sum(axis=1))

        result = table(queries.segment_clusters(spark, data_dir)).set_index(
            list(flows.CORRIDOR)
        )
        assert (
            result.total_transactions.to_dict() == purpose_counts.sum(axis=1).to_dict()
        )
        result = result.loc[features.index]
        centroids = features.groupby(result.cluster_id).mean()
        distances = np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert result.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(result)), result.cluster_id]
        )
        assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95


class TestChannelModel:
    def test_accuracy_is_comparable_to_per_purpose_mode_baseline(
        self, spark, data_dir, clean
    ):
        labelled = clean[~clean.formainiciacao.isin(list(PLACEHOLDERS))]
        training = labelled[labelled.anomes < "202401"]
        test = labelled[labelled.anomes >= "202401"]
        mode_by_purpose = training.groupby("finalidade").formainiciacao.agg(
            lambda channels: channels.mode()[0]
        )
        baseline = test.finalidade.map(mode_by_purpose).fillna(
            training.formainiciacao.mode()[0]
        )

        predictions = table(queries.channel_imputation(spark, data_dir))
        scored = test.merge(predictions, on=list(channel_model.FEATURES))
        assert len(predictions) == len(
            clean.drop_duplicates(list(channel_model.FEATURES))
        )
        assert (predictions.unlabelled_rows.sum(), predictions.test_rows.sum()) == (
            len(clean) - len(labelled),
            len(test),
        )
        assert (
            predictions.test_hits.sum()
            == (scored.formainiciacao == scored.predicted_channel).sum()
        )
        assert (
            predictions.test_hits.sum()
            >= 0.98 * (baseline == test.formainiciacao).sum()
        )

    def test_imputes_only_missing_channels_without_label_leakage(self, spark):
        rows = [
            make_raw_row(formainiciacao="Old"),
            make_raw_row(formainiciacao=None, finalidade="Unseen"),
        ]
        clean_df = silver.clean_extract(
            make_raw_extract(
                spark, *rows, *[make_raw_row(anomes=202401, formainiciacao="New")] * 200
            )
        )
        imputed_df = channel_model.fill_channels(
            clean_df, channel_model.predict_channels(clean_df, "202401")
        )
        assert_rows_equal(
            imputed_df.groupBy("formainiciacao", "channel_imputed").count(),
            [("OLD", False, 1), ("OLD", True, 1), ("NEW", False, 200)],
        )

    def test_predicts_null_without_training_rows(self, spark):
        predictions = channel_model.predict_channels(
            silver.clean_extract(make_raw_extract(spark, make_raw_row())), "202301"
        )
        assert collect_rows(
            predictions, "predicted_channel", "test_rows", "test_hits"
        ) == [(None, 1, 0)]


class TestTicketModel:
    def test_outperforms_per_nature_mean_baseline_on_held_out_rows(
        self, spark, data_dir, priced
    ):
        labelled = priced.assign(target=np.log(priced.ticket))
        training = labelled[labelled.anomes < "202401"]
        test = labelled[labelled.anomes >= "202401"]
        baseline = test.natureza.map(training.groupby("natureza").target.mean()).fillna(
            training.target.mean()
        )

        predictions = table(queries.ticket_model(spark, data_dir))
        scored = test.merge(predictions, on=list(FEATURES))
        groups = scored.groupby(list(FEATURES)).target
        assert len(scored) == len(test) == predictions.test_rows.sum()
        assert scored.actual_log_ticket.to_numpy() == pytest.approx(
            groups.transform("mean").to_numpy()
        )
        assert ((scored.target - scored.predicted_log_ticket) ** 2).mean() < (
            (test.target - baseline) ** 2
        ).mean()

    @pytest.mark.parametrize(
        ("test_from", "predicted"), [("202401", float(np.log(10))), ("202301", None)]
    )
    def test_unseen_categories_fall_back_to_training_mean_if_available(
        self, spark, test_from, predicted
    ):
        unseen_row = make_raw_row(
            anomes=202401, natureza="X", finalidade="Y", pag_regiao="Z", valor="9.999"
        )
        predictions = predict_log_tickets(
            silver.clean_extract(make_raw_extract(spark, make_raw_row(), unseen_row)),
            test_from,
        )
        assert_rows_equal(
            predictions.where("natureza = 'X'").select("predicted_log_ticket"),
            [(predicted,)],
        )
