"""Training, judged by held-out accuracy, by dense NumPy solutions and by repeatability."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import duckdb_result, rows
from tests.tables import make_dataframe
from viewrec.models import (
    FactorModel,
    ImplicitLeastSquares,
    Logistic,
    SquaredError,
    Warp,
    blocks,
    fit_explicit,
    fit_implicit,
    fit_ranking,
)
from viewrec.models.blocks import BlockLayout
from viewrec.models.gradient import (
    MIN_SAMPLE_WEIGHT,
    TrainingBlock,
    UnpackedStates,
    EmbeddingStates,
)
from viewrec.models.training import continue_training
from viewrec.operators.holdout import mark_holdout, mask_test_ratings
from viewrec.operators.metrics import compute_quality_metrics
from viewrec.operators.pairs import is_watched
from viewrec.plans.evaluation import fit_and_recommend_holdout
from viewrec.plans.serving import LONG_TAIL_MAX_VIEWERS
from viewrec.plans.training import train_genre_model
from viewrec.queries import fragments_sql, training
from viewrec.session import run_concurrently
from viewrec.sources import Sources
from viewrec.sources.scratch import materialize

RATINGS_SCHEMA = "subsr_id bigint, program_id bigint, rating double"


def load_rating_matrix(data_dir):
    """Subscribers by programmes, NaN where unrated."""
    pairs = duckdb_result(
        data_dir,
        fragments_sql.build_query(fragments_sql.build_log_ctes(), "FROM pairs"),
    ).to_pandas()
    return pairs.pivot(index="subsr_id", columns="program_id", values="rating")


def get_biases_and_factors(model, side, ids):
    """The biases and factors of these ids in a stacked model, zeros where absent."""
    known = model[model.side == side].set_index("id")
    factors = pd.DataFrame(np.vstack(known.factors), known.index, dtype=float).reindex(
        ids, fill_value=0
    )
    return (
        known.get("bias", pd.Series(dtype=float)).reindex(ids, fill_value=0).to_numpy(),
        factors.to_numpy(),
    )


def compute_score_matrices(model, grid):
    """The scores of all combinations, from the biases alone and in full."""
    (own, tastes), (appeal, traits) = get_biases_and_factors(
        model, "subscriber", grid.index
    ), get_biases_and_factors(model, "program", grid.columns)
    return own[:, None] + appeal, own[:, None] + appeal + tastes @ traits.T


def mean_auc(scores, watched):
    """Over watched pairs, the mean share of the subscriber's unwatched programmes that score lower."""
    shares = []
    for row, liked in zip(np.broadcast_to(scores, watched.shape), watched):
        others = np.sort(row[~liked])
        lower, not_higher = (
            others.searchsorted(row[liked], side) for side in ("left", "right")
        )
        shares += list((lower + not_higher) / 2 / len(others))
    return np.mean(shares)


def assert_model_coverage(model, grid, observed, count_column, width):
    for side, counts in (
        ("subscriber", observed.sum(axis=1)),
        ("program", observed.sum(axis=0)),
    ):
        assert (
            model[model.side == side]
            .set_index("id")[count_column]
            .sort_index()
            .to_dict()
            == counts.to_dict()
        )
    assert len(model) == sum(grid.shape)
    assert all(
        len(factors) == width and np.isfinite(factors).all()
        for factors in model.factors
    )


def fitted(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def grid(medium_dir):
    return load_rating_matrix(medium_dir)


@pytest.fixture(scope="module")
def planted(spark):
    """Four groups of subscribers who each watch 20 of their own 50 programmes and glance at a few others."""
    random = np.random.default_rng(0)
    pairs = {}
    for subscriber in range(400):
        for program in random.choice(200, 4):
            pairs[subscriber, int(program)] = random.uniform(0.05, 0.2)
        for program in random.choice(50, 20, replace=False):
            pairs[subscriber, int(program) * 4 + subscriber % 4] = random.uniform(
                0.7, 1
            )
    table = make_dataframe(
        spark, RATINGS_SCHEMA, [(*pair, rating) for pair, rating in pairs.items()]
    )
    return mark_holdout(materialize(table), is_watched())


def held_out_recall(marked, fit):
    return (
        compute_quality_metrics(fit_and_recommend_holdout(marked, is_watched(), fit))
        .first()
        .recall
    )


def test_blocks_stay_bounded_at_any_size():
    for examples in (0, 10**4, 10**6, 10**9, 10**12):
        assert (
            examples / BlockLayout.of(examples, 5000).blocks
            <= blocks.MAX_BLOCK_EXAMPLES
        )


@pytest.mark.parametrize(
    "programs_per_block",
    [blocks.PROGRAMS_PER_BLOCK, 30],
    ids=["whole", "divided catalogue"],
)
def test_both_ranking_models_find_planted_tastes(
    planted, monkeypatch, programs_per_block
):
    """Lists that ignore taste would reach a recall of about 0.055 here, and perfect ones about 0.25."""
    monkeypatch.setattr(blocks, "PROGRAMS_PER_BLOCK", programs_per_block)
    monkeypatch.setattr(
        "viewrec.models.least_squares.PROGRAMS_PER_PART", programs_per_block
    )
    assert (
        held_out_recall(planted, lambda pairs: fit_ranking(pairs, is_watched(), Warp()))
        > 0.2
    )
    least_squares = ImplicitLeastSquares(components=4, epochs=4)
    assert (
        held_out_recall(planted, lambda pairs: fit_implicit(pairs, least_squares)) > 0.2
    )


def test_training_repeats_exactly_however_rows_lie_and_lineage_is_cut(
    planted, monkeypatch
):
    pairs = mask_test_ratings(planted)
    learner = Warp(epochs=4)
    first = rows(fit_ranking(pairs, is_watched(), learner).stacked())
    monkeypatch.setattr(blocks, "STEPS_PER_CHECKPOINT", 2)
    assert (
        rows(
            fit_ranking(
                pairs.orderBy(F.desc("rating")).repartition(5), is_watched(), learner
            ).stacked()
        )
        == first
    )


def test_subscribers_travel_many_to_a_row_and_programmes_one_by_one():
    random = np.random.default_rng(0)
    ids = np.arange(2500) * 3 - 7
    states = EmbeddingStates(
        random.random((2500, 4), np.float32),
        random.random((2500, 2)),
        np.empty((2500, 0), np.float32),
    )
    for side, row_count in (("subscriber", 3), ("program", 2500)):
        sent = blocks._ParameterUpdates(
            side, ids, np.full(2500, 2), ids % 5, states, random.random((2500, 2))
        )
        shuffled = pa.table(sent.as_rows()).sort_by([("id", "descending")])
        assert len(shuffled) == row_count
        np.testing.assert_equal(blocks._ParameterUpdates.mixed(shuffled, side, 3), sent)


def test_the_model_does_not_depend_on_how_many_subscribers_share_a_row(
    planted, monkeypatch
):
    first = rows(fit_ranking(planted, is_watched(), Warp(epochs=2)).stacked())
    monkeypatch.setattr(blocks, "SUBSCRIBERS_PER_ROW", 7)
    assert rows(fit_ranking(planted, is_watched(), Warp(epochs=2)).stacked()) == first


@pytest.mark.parametrize(
    ("pool_size", "max_sampled"), [(300, 10), (300, 3), (20, 10), (0, 10)]
)
def test_each_rival_is_the_first_unwatched_draw_within_the_margin(
    pool_size, max_sampled
):
    random = np.random.default_rng(0)
    learner = Warp(components=3, max_sampled=max_sampled)
    tastes, traits = (
        np.float32(random.integers(-3, 4, (count, 4))) for count in (200, 300)
    )
    watched = random.random((200, 300)) < np.where(np.arange(300) < 20, 0.3, 0.002)
    sides = [
        UnpackedStates.of(EmbeddingStates(side, np.ones((len(side), 2)), side[:, :0]))
        for side in (tastes, traits)
    ]
    block = TrainingBlock(
        *sides,
        *watched.nonzero(),
        np.ones(watched.sum()),
        np.arange(pool_size),
        300,
        1.0,
    )

    scores = traits[:, 0] + tastes[:, 1:] @ traits[:, 1:].T
    expected = []
    drawn = (
        np.random.default_rng(1).integers(pool_size, size=(watched.sum(), max_sampled))
        if pool_size
        else []
    )
    for row, liked, columns in zip(block.rows, block.columns, drawn):
        for draws, column in enumerate(columns, 1):
            if (
                not watched[row, column]
                and scores[row, column] > scores[row, liked] - learner.margin
            ):
                expected.append(
                    (row, liked, column, np.log1p(299 // draws) / np.log1p(300))
                )
                break

    pulls, pushes = learner.slopes(
        block, np.arange(watched.sum()), np.random.default_rng(1)
    )
    np.testing.assert_allclose(
        list(zip(pulls.positions, *np.split(pushes.positions, 2), pulls.scale)),
        expected,
    )


def test_reports_summed_in_a_tree_mix_like_reports_summed_by_the_blocks(
    planted, monkeypatch
):
    def trained(**limits):
        for name, value in limits.items():
            monkeypatch.setattr(blocks, name, value)
        model = fit_ranking(planted, is_watched(), Logistic()).stacked()
        return np.array([[*row[1:-1], *row[-1]] for row in rows(model)])

    directly = trained(MIN_BLOCKS=7, REPORTS_PER_BLOCK=7)
    assert trained(
        REPORTS_PER_BLOCK=1, REPORTS_PER_SUM=2, MAX_TASKS=3
    ) == pytest.approx(directly, abs=1e-5)


def test_many_like_blocks_leave_the_same_state_and_step_size_as_one_and_idle_ones_do_not_count():
    random = np.random.default_rng(0)
    after_and_before = EmbeddingStates(
        np.float32(random.random((2, 4))), random.random((2, 2)), np.zeros((2, 0))
    )

    def mixed(versions):
        weights = np.array([[0.3, 0.3], [MIN_SAMPLE_WEIGHT, MIN_SAMPLE_WEIGHT]])[
            versions
        ]
        return np.hstack(
            EmbeddingStates(*(part[versions] for part in after_and_before)).mixed(
                weights, np.array([0])
            )[0]
        )

    assert mixed([0] * 10**6) == pytest.approx(mixed([0]), rel=1e-5)
    assert mixed([0, *[1] * 10**5]) == pytest.approx(mixed([0]), rel=1e-3)


def test_a_divided_catalogue_offers_each_programme_as_a_negative_equally_often(
    planted, monkeypatch
):
    class CountingPools(Warp):
        def learn(self, block, passes, random):
            assert block.catalog_size == 200
            block.programs.vectors[block.pool, 0] += 1

    monkeypatch.setattr(blocks, "PROGRAMS_PER_BLOCK", 50)
    model = fit_ranking(planted, is_watched(), CountingPools(epochs=1))
    assert rows(model.programs.select("bias").distinct()) == [(0.25,)]


def test_planted_tastes_are_also_found_by_many_small_blocks(planted, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_BLOCKS", 64)
    monkeypatch.setattr(blocks, "MAX_TASKS", 8)
    assert (
        held_out_recall(planted, lambda pairs: fit_ranking(pairs, is_watched(), Warp()))
        > 0.2
    )


def test_a_divided_catalogue_keeps_the_programmes_that_nobody_watched(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "PROGRAMS_PER_BLOCK", 10)
    pairs = make_dataframe(
        spark,
        RATINGS_SCHEMA,
        [(program % 3, program, 1.0 if program < 5 else None) for program in range(80)],
    )
    model = fit_ranking(pairs, is_watched(), Warp(epochs=2))
    assert rows(model.programs.select("program_id", "examples")) == [
        (n, int(n < 5)) for n in range(80)
    ]


@pytest.mark.parametrize("ratings", [(1e7, 1e7, -1e7), (1e200, 1e30, -1e99)])
def test_an_absurd_rating_leaves_every_model_finite(spark, planted, caplog, ratings):
    pairs = planted.drop("is_test").union(
        make_dataframe(
            spark, RATINGS_SCHEMA, list(zip((0, 1000, 1), (1000, 0, 1001), ratings))
        )
    )
    fits = [
        partial(fit_explicit, pairs),
        partial(fit_implicit, pairs, ImplicitLeastSquares(epochs=3)),
        *(
            partial(fit_ranking, pairs, is_watched(), learner)
            for learner in (Logistic(), Warp())
        ),
    ]
    for model in run_concurrently(spark, fits):
        assert np.isfinite(
            [[bias, *factors] for *_, bias, factors in rows(model.stacked())]
        ).all()
    assert "most predictions will be clipped" in caplog.text


def test_ratings_reach_the_learners_unchanged(spark):
    def reporting(learner):
        class Reporting(learner):
            def learn(self, block, passes, random):
                block.subscribers.vectors[block.rows, 0] = block.values

        return Reporting(components=1, epochs=1)

    def values(model):
        return [
            bias + model.global_mean
            for _, bias in rows(model.subscribers.select("subsr_id", "bias"))
        ]

    pairs = make_dataframe(spark, RATINGS_SCHEMA, [(1, 1, 1e7), (2, 1, 1e30)])
    assert values(fit_ranking(pairs, is_watched(), reporting(Warp))) == pytest.approx(
        [1e7, 1e30]
    )
    assert values(fit_explicit(pairs, reporting(SquaredError))) == pytest.approx(
        [1e7, 1e30], abs=1e23
    )


def test_the_unit_of_the_gradients_changes_no_learnt_value(planted, monkeypatch):
    usual = rows(fit_ranking(planted, is_watched(), Warp(epochs=2)).stacked())
    monkeypatch.setattr(
        "viewrec.models.training.gradient_unit", lambda largest: 2.0**300
    )
    assert rows(fit_ranking(planted, is_watched(), Warp(epochs=2)).stacked()) == usual


def test_factors_of_another_width_than_declared_are_refused(awkward):
    model = FactorModel(
        awkward.subscriber_factors, awkward.program_factors, components=20
    )
    with pytest.raises(Exception, match="must have 20 elements"):
        rows(model.score(awkward.watches.select("subsr_id", "program_id")))


def test_learners_refuse_impossible_settings():
    for learner, setting in [
        (Warp, {"components": 0}),
        (Logistic, {"epochs": -1}),
        (ImplicitLeastSquares, {"l2": 0}),
    ]:
        with pytest.raises(ValueError, match="needs a component"):
            learner(**setting)


LOWERED_LIMITS = {
    "blocks.MAX_TASKS": 3,
    "blocks.PROGRAMS_PER_BLOCK": 30,
    "blocks.EXAMPLES_PER_ROW": 70,
    "least_squares.SHARES_PER_BLOCK": 190,
    "least_squares.SHARES_PER_SUM": 5,
    "least_squares.PROGRAMS_PER_PART": 40,
    "least_squares.EXAMPLES_PER_STEP": 16,
}


@pytest.mark.parametrize(
    "limits", [{}, LOWERED_LIMITS], ids=["usual limits", "every limit lowered"]
)
def test_least_squares_programmes_solve_the_dense_problem(
    spark, planted, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(f"viewrec.models.{name}", value)
    pairs = planted.drop("is_test").union(
        make_dataframe(spark, RATINGS_SCHEMA, [(1000, 0, 1e7), (1001, 0, 1e8)])
    )
    ratings = pairs.toPandas().pivot(
        index="subsr_id", columns="program_id", values="rating"
    )
    model = (
        fit_implicit(pairs, ImplicitLeastSquares(components=5, epochs=2, l2=0.5))
        .stacked()
        .toArrow()
        .to_pandas()
    )
    tastes = get_biases_and_factors(model, "subscriber", ratings.index)[1]
    traits = get_biases_and_factors(model, "program", ratings.columns)[1]
    for found, column in zip(traits, ratings.fillna(0).to_numpy().T):
        weighted = tastes.T * (1 + column)
        expected = np.linalg.solve(
            weighted @ tastes + 0.5 * np.eye(5), weighted @ (column > 0)
        )
        assert found == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_folded_in_factors_solve_the_dense_problem(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stored = (
        FactorModel.from_sources(Sources.from_parquet(spark, data_dir))
        .stacked()
        .toArrow()
        .to_pandas()
    )
    programs = stored.id[stored.side == "program"]
    traits = get_biases_and_factors(stored, "program", programs)[1]
    ratings = (
        load_rating_matrix(data_dir).reindex(columns=programs).fillna(0).clip(lower=0)
    )
    newcomers = ratings[
        ratings.any(axis=1)
        & ~ratings.index.isin(stored.id[stored.side == "subscriber"])
    ]
    expected = []
    for subscriber, row in zip(newcomers.index, newcomers.to_numpy()):
        weighted = traits.T * (1 + row)
        solution = np.linalg.solve(weighted @ traits + np.eye(30), weighted @ (row > 0))
        values = [pytest.approx(value, rel=1e-9, abs=1e-12) for value in solution]
        expected += [(subscriber, place, value) for place, value in enumerate(values)]
    assert expected and rows(training.fold_in_subscribers(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_explicit_factors_explain_more_than_the_mean_and_the_biases(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    ratings = load_rating_matrix(data_dir).dropna(how="all").dropna(how="all", axis=1)
    model = fitted(training.fit_explicit_factors, spark, data_dir)
    assert_model_coverage(model, ratings, ratings.notna(), "ratings", 100)
    assert np.allclose(model.global_mean, np.nanmean(ratings))
    predictions = (
        np.clip(np.nanmean(ratings) + scores, 0, 1)
        for scores in compute_score_matrices(model, ratings)
    )
    biased, full = (
        np.sqrt(np.nanmean((predicted - ratings) ** 2)) for predicted in predictions
    )
    assert full < 0.95 * biased < 0.9 * np.nanstd(ratings)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_logistic_loss_falls_and_biases_follow_popularity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings = load_rating_matrix(data_dir)
    model = fitted(training.fit_logistic_factors, spark, data_dir)
    assert_model_coverage(model, ratings, ratings.notna(), "ratings", 10)
    weights = ratings.fillna(0).clip(lower=0).to_numpy()
    assert (
        np.average(
            np.logaddexp(0, -compute_score_matrices(model, ratings)[1]), weights=weights
        )
        < 0.5
    )
    assert (
        np.corrcoef(
            get_biases_and_factors(model, "program", ratings.columns)[0],
            weights.sum(axis=0),
        )[0, 1]
        > 0.5
    )
    assert all(factors.any() for factors in model.factors)


@pytest.mark.parametrize(
    "query", [training.fit_warp_factors, training.fit_implicit_factors]
)
def test_ranking_models_beat_viewer_counts_and_their_own_biases(
    spark, medium_dir, grid, query
):
    model = fitted(query, spark, medium_dir)
    watched = (grid > 0).to_numpy()
    assert_model_coverage(model, grid, grid > 0, "watched_pairs", 30)
    biased, full = (
        mean_auc(scores, watched) for scores in compute_score_matrices(model, grid)
    )
    assert full > max(biased, mean_auc(watched.sum(axis=0), watched)) + 0.02
    if "bias" not in model:
        assert not np.vstack(model.factors[model.watched_pairs == 0]).any()


def test_a_warm_start_improves_the_stored_model_and_stays_near_it(
    spark, medium_dir, grid
):
    stored = (
        FactorModel.from_sources(Sources.from_parquet(spark, medium_dir))
        .stacked()
        .toArrow()
        .to_pandas()
    )
    model = fitted(training.warm_start_refit, spark, medium_dir)
    watched = (grid > 0).to_numpy()
    before, after = (
        mean_auc(compute_score_matrices(version, grid)[1], watched)
        for version in (stored, model)
    )
    assert after > before + 0.02

    both = model.merge(
        stored,
        on=["side", "id"],
        how="outer",
        suffixes=("", "_before"),
        validate="one_to_one",
    )
    logged = np.where(
        both.side == "program", both.id.isin(grid.columns), both.id.isin(grid.index)
    )
    assert len(both) == len(model) and logged.sum() == sum(grid.shape)
    assert (both.is_new == both.bias_before.isna()).all()
    assert (both.bias[~logged] == both.bias_before[~logged]).all()
    assert (
        np.vstack(both.factors[~logged]) == np.vstack(both.factors_before[~logged])
    ).all()
    moved = both[logged & ~both.is_new & (both.side == "program")]
    vectors = zip(moved.factors, moved.factors_before)
    cosines = [
        new @ old / np.linalg.norm(new) / np.linalg.norm(old)
        for new, old in vectors
        if old.any()
    ]
    assert np.mean(cosines) > 0.7


def test_the_anchor_bounds_the_drift_of_a_warm_start_however_much_data_there_is(
    planted,
):
    first = fit_ranking(planted, is_watched(), Warp(epochs=1))
    tenfold = planted.withColumn(
        "subsr_id", F.explode(F.sequence("subsr_id", F.lit(3999), F.lit(400)))
    )

    def drift(pairs, **settings):
        updated = continue_training(
            first, pairs, is_watched(), Warp(epochs=6, **settings)
        )
        before, after = (
            np.array([row[-1] for row in rows(model.programs)])
            for model in (first, updated)
        )
        return np.linalg.norm(after - before)

    anchored = drift(tenfold)
    assert anchored < 1.2 * drift(planted)
    assert drift(tenfold, anchoring=0.0) > 1.2 * anchored


def test_genres_rank_programmes_whose_viewing_was_withheld(
    spark, medium_dir, grid, output
):
    sources = Sources.from_parquet(spark, medium_dir)
    is_kept = F.col("program_id") % 5 != 0
    kept_logs = {
        "vods_sumut": sources.watches.where(is_kept),
        "contlog": sources.clicks.where(is_kept),
    }
    reduced = sources.replacing(kept_logs)
    model = train_genre_model(reduced, output).toArrow().to_pandas()
    withheld = grid.loc[:, grid.columns % 5 == 0]
    placed = withheld.loc[:, withheld.columns.isin(model.id[model.side == "program"])]
    assert placed.shape[1] > 0.8 * withheld.shape[1]
    biased, full = (
        mean_auc(scores, (placed > 0).to_numpy())
        for scores in compute_score_matrices(model, placed)
    )
    assert full > max(0.65, biased + 0.1)


def test_discovery_lists_hold_only_little_watched_programmes_and_some_unwatched_ones(
    spark, small_dir
):
    watched = load_rating_matrix(small_dir) > 0
    entries = fitted(training.genre_discovery_lists, spark, small_dir)
    viewers = watched.sum().reindex(entries.program_id, fill_value=0)
    assert len(entries) == 10 * watched.any(axis=1).sum()
    assert (viewers.min(), viewers.max()) == (0, LONG_TAIL_MAX_VIEWERS)
    assert (
        not watched.stack()
        .reindex(zip(entries.subsr_id, entries.program_id), fill_value=False)
        .any()
    )


@pytest.mark.parametrize(
    "query",
    [
        training.fit_explicit_factors,
        training.fit_logistic_factors,
        training.fit_warp_factors,
        training.fit_implicit_factors,
        training.warm_start_refit,
        training.genre_model_update,
    ],
)
def test_training_copes_with_awkward_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    model, nothing = run_concurrently(
        spark,
        [partial(fitted, query, spark, tables) for tables in (awkward_dir, empty_dir)],
    )
    assert nothing.empty
    assert not model.duplicated(["side", "id"]).any()
    assert (
        np.isfinite(np.vstack(model.factors)).all()
        and np.isfinite(model.get("bias", 0)).all()
    )
