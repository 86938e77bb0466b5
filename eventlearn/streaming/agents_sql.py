"""DuckDB reference queries for the final output of the agent streams that do not run Q-learning."""

from eventlearn.plans.agents_sql import RECOMMENDATIONS, WITH_AGENT_MODELS

RL_MODEL_STREAM = f"""
{WITH_AGENT_MODELS} SELECT agent_id, state_no, action_no, n, next_state, expected_reward FROM pairs"""

RL_POLICY_STREAM = f"""
SELECT received_at::DATE AS received_on, best_action, count(*) AS n_recommended,
       count(*) FILTER (followed) AS n_followed
FROM ({RECOMMENDATIONS}) GROUP BY ALL"""
