"""Uplift model for retention contacts, trained on campaigns with a control group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.models import regression
from lapsewise.models.features import (
    BEHAVIOR_FEATURES,
    HISTORY_COLUMNS,
    HISTORY_WINDOWS,
    get_cutoff_date,
)
from lapsewise.models.forecasts import YEAR_DAYS, Forecast
from lapsewise.operators.campaigns import (
    ENTRY_KEY_COLUMNS,
    IS_TREATED,
    filter_controlled_responses,
)
from lapsewise.operators.timeline import (
    CUMULATIVE_WINDOW,
    score_probes,
    build_timeline_with_probes,
)
from lapsewise.sources.storage import materialize

CATEGORICAL_COLUMNS = ("goal", "segment_at_contact")


def build_contact_examples(
    responses: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return completed responses from controlled campaigns, with customer features as of the contact date."""
    passthrough_columns = (*ENTRY_KEY_COLUMNS, "arm", "goal", "response_days")
    probes = filter_controlled_responses(responses, campaigns).selectExpr(
        *passthrough_columns,
        "contact_date AS analysis_date",
        "int(response_orders > 0) AS responded",
    )
    scored = score_probes(
        build_timeline_with_probes(lines, probes),
        **HISTORY_WINDOWS,
        segment_at_contact=f"last(segment, true) {CUMULATIVE_WINDOW}",
    )
    return scored.selectExpr(
        *passthrough_columns,
        "analysis_date",
        "responded",
        "segment_at_contact",
        *HISTORY_COLUMNS,
    )


def uplift_holdout(
    responses: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> Forecast:
    """Train on response windows that closed before the final year, and predict uplift for all later contacts.

    A single logistic model includes each feature as a main effect and as a treatment interaction. Uplift is the
    predicted response probability under treatment minus that under control, regardless of the assigned arm.
    """
    cutoff_sql = f"DATE '{get_cutoff_date(lines, YEAR_DAYS)}'"
    examples = materialize(build_contact_examples(responses, campaigns, lines))
    train_df = examples.filter(
        f"datediff({cutoff_sql}, analysis_date) >= greatest(response_days, 0)"
    )

    main_effects = {
        **BEHAVIOR_FEATURES,
        "never_bought": "int(order_days = 0)",
        "log_window": f"ln(greatest(response_days, 1) / {policy.DEFAULT_RESPONSE_DAYS})",
    }
    interactions = {
        f"treated_{name}": f"is_treated * ({expr})"
        for name, expr in {"at_all": "1", **main_effects}.items()
    }
    categories = {f"each_{name}": name for name in CATEGORICAL_COLUMNS}
    categories |= {
        f"treated_{name}": f"if(is_treated = 1, concat_ws(':', '', {name}), NULL)"
        for name in CATEGORICAL_COLUMNS
    }
    train_with_treatment = train_df.selectExpr("*", f"int({IS_TREATED}) AS is_treated")
    model = regression.fit(
        train_with_treatment,
        main_effects | interactions,
        "responded",
        categories=categories,
    )

    holdout_df = examples.filter(f"analysis_date > {cutoff_sql}")
    for is_treated, name in enumerate(("held_back_chance", "treated_chance")):
        counterfactual_df = model.transform(
            holdout_df.withColumn("is_treated", F.lit(is_treated))
        )
        holdout_df = counterfactual_df.selectExpr(
            *holdout_df.columns, f"prediction AS {name}"
        )
    uplift_sql = "treated_chance - held_back_chance AS predicted_uplift"
    return Forecast(
        model, holdout_df.selectExpr(*ENTRY_KEY_COLUMNS, "arm", "responded", uplift_sql)
    )
