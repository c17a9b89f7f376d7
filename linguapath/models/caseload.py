"""Project the outcomes of open pathways with a Markov chain of monthly state transitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linguapath.columns import DISCHARGED_ON, RECOVERED, STATED_SESSIONS
from linguapath.functions.dates import shift_months
from linguapath.operators.populations import get_pathway_rows, with_cohort
from linguapath.operators.ranking import share_of_group
from linguapath.sources.reader import Sources

# An open pathway's state is its session count, capped at MAX_SESSIONS. The two absorbing states
# are numbered above the cap, so they take precedence when a month's maximum state is selected.
MAX_SESSIONS = 8
EXITED_STATE = MAX_SESSIONS + 1
RECOVERED_STATE = MAX_SESSIONS + 2


def caseload_outcome_projection(
    spark: SparkSession, source: str, months: int = 24
) -> DataFrame:
    """Project the probabilities that an open pathway has recovered or exited after ``months``.

    Returns one row per cohort and current session count; ``moves`` is the number of monthly
    transitions observed from that state. A state with no observed transitions is absorbing.
    """
    transitions = get_monthly_transitions(Sources(spark, source))
    counts = transitions.groupBy("cohort", "origin", "destination").count()
    transition = struct("origin", "destination", "count", "chance")
    # The collected list is bounded: at most one entry per pair of the eleven states per cohort.
    chains = (
        counts.withColumn("chance", share_of_group("count", "cohort", "origin"))
        .groupBy("cohort")
        .agg(sort_array(collect_list(transition)).alias("chain"))
        .withColumns(
            {
                "recovered": _state_probabilities(
                    RECOVERED_STATE, col("chain"), months
                ),
                "left": _state_probabilities(EXITED_STATE, col("chain"), months),
            }
        )
    )
    return (
        chains.select("cohort", "recovered", "left", inline("chain"))
        .groupBy("cohort", col("origin").alias("sessions"))
        .agg(
            F.sum("count").alias("moves"),
            F.max(get("recovered", "origin")).alias("chance_recovered"),
            F.max(get("left", "origin")).alias("chance_left"),
        )
    )


def get_monthly_transitions(src: Sources) -> DataFrame:
    """Return the state transitions of open pathways between consecutive calendar months."""
    is_discharged = isnotnull(DISCHARGED_ON)
    sessions = least(greatest(STATED_SESSIONS, lit(0)), lit(MAX_SESSIONS))
    state = when(is_discharged & col(RECOVERED), RECOVERED_STATE).when(
        is_discharged, EXITED_STATE
    )
    window = Window.partitionBy("pathway_id", "cohort").orderBy("month")
    return (
        with_cohort(get_pathway_rows(src), src)
        .groupBy("pathway_id", "cohort", "month")
        .agg(F.max(state.otherwise(sessions)).alias("origin"))
        .withColumns(
            {
                "destination": lead("origin").over(window),
                "seen_next_month": lead("month").over(window)
                == shift_months("month", 1),
            }
        )
        .filter((col("origin") <= MAX_SESSIONS) & col("seen_next_month"))
    )


def _state_probabilities(target_state: int, chain: Column, months: int) -> Column:
    """Return each state's probability of being in ``target_state`` after ``months``.

    Computed by backward recursion from the final month.
    """

    def step_backward(probs: Column, _: Column) -> Column:
        def update_probability(current_prob: Column, state: Column) -> Column:
            outgoing = F.filter(chain, lambda edge: edge["origin"] == state)
            terms = transform(
                outgoing, lambda edge: edge["chance"] * probs[edge["destination"]]
            )
            expected = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
            return when(size(outgoing) > 0, expected).otherwise(current_prob)

        return transform(probs, update_probability)

    terminal_probs = lit(
        [float(state == target_state) for state in range(RECOVERED_STATE + 1)]
    )
    return aggregate(array_repeat(lit(0), months), terminal_probs, step_backward)
