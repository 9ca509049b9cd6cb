"""The Erlang C staffing formula as a column expression."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

# Search ten standard deviations on each side of the load; anything further out is below double precision.
_SEARCH_RANGE_FACTOR = 10


def required_agents(
    load: Column, handle_seconds: Column, answer_seconds: int, target: float
) -> Column:
    """Return a struct of the minimum number of ``agents`` that meets the target and the resulting ``service_level``.

    Iterates the Erlang B recurrence one agent at a time. It uses no powers or factorials, so it cannot
    overflow. It also converges regardless of its initial value, so iteration starts just below the load
    and takes about 20 * sqrt(load) steps.
    """
    search_radius = sqrt(load) * _SEARCH_RANGE_FACTOR + _SEARCH_RANGE_FACTOR
    candidates = sequence(
        greatest(floor(load - search_radius), lit(1)), ceil(load + search_radius)
    )

    def build_state(
        agents: Column, blocking_prob: Column, service_level: Column
    ) -> Column:
        return struct(
            agents.alias("agents"),
            blocking_prob.alias("blocking"),
            service_level.alias("service_level"),
        )

    def add_agent(state: Column, agents: Column) -> Column:
        overflow = load * state["blocking"]
        blocking_prob = overflow / (agents + overflow)
        wait_prob = agents * blocking_prob / (agents - load * (1 - blocking_prob))
        late_prob = wait_prob * exp((load - agents) * answer_seconds / handle_seconds)
        next_state = build_state(
            agents, blocking_prob, when(agents > load, 1 - late_prob).otherwise(0.0)
        )
        return when(state["service_level"] >= target, state).otherwise(next_state)

    return aggregate(
        candidates, build_state(lit(0).cast("long"), lit(1.0), lit(0.0)), add_agent
    )
