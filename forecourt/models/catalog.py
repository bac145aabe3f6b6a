"""Named model presets and their hyperparameters for each training job."""

from forecourt.models.linear import ElasticNet, LeastSquares, Ridge, log_spaced
from forecourt.models.training_set import Learner
from forecourt.models.trees import Boosting, Forest

_SUBSAMPLING_PARAMS = {"row_share": 0.8, "feature_share": 0.8}

MAIN_MODELS: dict[str, Learner] = {
    "Ridge": Ridge(log_spaced(0.01, 10_000, 50)),
    "Lasso": ElasticNet(log_spaced(0.1, 10_000, 50)),
    "ElasticNet": ElasticNet(
        log_spaced(0.1, 10_000, 30), l1_ratios=(0.1, 0.3, 0.5, 0.7, 0.9)
    ),
    "RandomForest": Forest(trees=300, max_depth=15, min_leaf_rows=2),
    "BoostedDepthwise": Boosting(
        rounds=500,
        learning_rate=0.03,
        max_depth=8,
        min_leaf_rows=3,
        **_SUBSAMPLING_PARAMS,
    ),
    "BoostedHistogram": Boosting(
        rounds=500, learning_rate=0.03, max_depth=10, min_leaf_rows=20, patience=20
    ),
}

# Additional boosting presets that the main job trains only when they are requested by name.
OPTIONAL_MODELS: dict[str, Learner] = {
    "BoostedLeafwise": Boosting(
        rounds=500,
        learning_rate=0.03,
        max_depth=10,
        min_leaf_rows=20,
        feature_share=0.8,
        patience=50,
        max_leaves=64,
        l1=0.1,
        l2=1.0,
    ),
    "BoostedSymmetric": Boosting(
        rounds=500, learning_rate=0.03, max_depth=8, symmetric=True, l2=3.0
    ),
    "BoostedAllFeatures": Boosting(
        rounds=500, learning_rate=0.03, max_depth=8, row_share=0.8
    ),
    "BoostedShallow": Boosting(
        rounds=500, learning_rate=0.03, max_depth=6, min_leaf_rows=20, patience=50
    ),
}

# For a bag-of-words matrix, where the ridge alpha acts as a pseudo-count of average cars.
WORD_EFFECT_MODELS: dict[str, Learner] = {
    "Ridge": Ridge(log_spaced(3, 3000, 7)),
    "Lasso": ElasticNet(log_spaced(3, 3000, 7)),
}

BASIC_MODELS: dict[str, Learner] = {
    "BoostedDepthwise": Boosting(rounds=200, learning_rate=0.05, max_depth=6),
    "Ridge": Ridge((0.01, 0.1, 1.0, 10.0, 50.0), standardize=True),
    "Lasso": ElasticNet((0.1, 1.0, 10.0, 50.0, 100.0), standardize=True),
    "ElasticNet": ElasticNet((100.0,), l1_ratios=(0.5,), standardize=True),
}

STUDY_MODELS: dict[str, Learner] = {
    "LeastSquares": LeastSquares(),
    "Ridge": Ridge((1.0,)),
    "RandomForest": Forest(trees=250, max_depth=20),
    "BoostedTrees": Boosting(rounds=300, learning_rate=0.1, max_depth=10),
}


def model_type(learner: Learner) -> str:
    return "tree" if isinstance(learner, Forest | Boosting) else "linear"
