"""DuckDB SQL equivalents of the agent jobs that need no sequential learning."""

_WITH_TRANSITIONS = """
WITH steps AS (
    SELECT DISTINCT * FROM agent_observations WHERE state_no BETWEEN 0 AND 99 AND action_no BETWEEN 0 AND 3),
moves AS (
    SELECT agent_id, seq, episode, lag(s) OVER log AS state_no, lag(a) OVER log AS action_no, reward, s AS next_state
    FROM (SELECT * RENAME (state_no AS s, action_no AS a) FROM steps)
    WINDOW log AS (PARTITION BY agent_id ORDER BY seq)
    QUALIFY lag(episode) OVER log = episode AND isfinite(reward))"""


def _build_model_ctes(keys: str) -> str:
    """Build the model CTEs: ``edges`` grouped by ``keys`` and next state, and ``pairs`` grouped by ``keys``."""
    return f"""
{_WITH_TRANSITIONS},
visits AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY seq, agent_id) AS visit,
           count(*) OVER (PARTITION BY {keys}) AS total
    FROM moves),
edges AS (
    SELECT {keys}, next_state, count(*) AS n, (n + 1e-9) / (max(total) + 100 * 1e-9) AS prob,
           (n + 1e-9) / (max(visit) + 100 * 1e-9) AS prob_last_seen
    FROM visits GROUP BY {keys}, next_state),
pairs AS (
    FROM (SELECT {keys}, count(*) AS n, avg(reward) AS mean_reward,
                 list_reduce(list(reward ORDER BY visit), lambda old, r: 0.8 * old + 0.2 * r, 0::DOUBLE)
                 AS expected_reward
          FROM visits GROUP BY {keys})
    JOIN (SELECT {keys}, first(next_state ORDER BY n DESC, next_state) AS next_state,
                 first(next_state ORDER BY prob_last_seen DESC, next_state) AS next_state_last_seen
          FROM edges GROUP BY {keys}) USING ({keys}))"""


WITH_AGENT_MODELS = _build_model_ctes("agent_id, state_no, action_no")
_WITH_POOLED_MODEL = _build_model_ctes("state_no, action_no")

RL_TRANSITIONS = f"{_WITH_TRANSITIONS} FROM moves"

RL_LOG_AUDIT = f"""
{_WITH_TRANSITIONS},
late AS (
    FROM steps s SEMI JOIN steps t ON s.agent_id = t.agent_id AND t.seq > s.seq AND t.received_at < s.received_at),
counts AS (
    SELECT agent_id, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct,
           (SELECT count(*) FROM steps WHERE agent_id = o.agent_id) AS n_steps,
           (SELECT count(*) FROM moves WHERE agent_id = o.agent_id) AS n_transitions,
           (SELECT count(*) FROM late WHERE agent_id = o.agent_id) AS n_late
    FROM agent_observations o GROUP BY agent_id)
SELECT agent_id, n_rows, n_rows - n_distinct AS n_repeats, n_distinct - n_steps AS n_invalid,
       n_steps, n_transitions, n_late
FROM counts"""

RL_EPISODE_RETURNS = f"""
{_WITH_TRANSITIONS}
SELECT agent_id, episode, count(*) AS n_transitions, sum(reward) AS total_reward,
       list_reduce(list(reward ORDER BY seq DESC), lambda later, r: r + 0.9 * later) AS discounted_return,
       arg_max(next_state, seq) AS final_state
FROM moves GROUP BY agent_id, episode"""

RL_TRANSITION_COUNTS = (
    f"{_WITH_POOLED_MODEL} SELECT state_no, action_no, next_state, n FROM edges"
)

RL_TRANSITION_PROBS = f"{_WITH_POOLED_MODEL} FROM edges"

RL_REWARD_MODEL = f"{_WITH_POOLED_MODEL} SELECT state_no, action_no, n, expected_reward, mean_reward FROM pairs"

RL_LIKELY_SUCCESSOR = f"""
{WITH_AGENT_MODELS} SELECT agent_id, state_no, action_no, next_state, next_state_last_seen FROM pairs"""

RL_GREEDY_POLICY = """
WITH options AS (
    SELECT *, unnest([0, 1, 2, 3]) AS action_no FROM (SELECT DISTINCT agent_id, state_no FROM q_priors))
SELECT agent_id, state_no, first(action_no ORDER BY coalesce(q, 0) DESC, action_no) AS best_action,
       max(coalesce(q, 0)) AS state_value
FROM options LEFT JOIN q_priors USING (agent_id, state_no, action_no) GROUP BY ALL"""

RECOMMENDATIONS = f"""
SELECT agent_id, seq, coalesce(policy.best_action, 0) AS best_action,
       action_no IS NOT DISTINCT FROM coalesce(policy.best_action, 0) AS followed, received_at
FROM (SELECT DISTINCT * FROM agent_observations WHERE state_no BETWEEN 0 AND 99)
LEFT JOIN ({RL_GREEDY_POLICY}) AS policy USING (agent_id, state_no)"""

RL_APPLY_POLICY = f"SELECT * EXCLUDE (received_at) FROM ({RECOMMENDATIONS})"
