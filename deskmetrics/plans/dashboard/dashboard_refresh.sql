WITH wide AS (
    SELECT *, created_at::DATE AS day, weekofyear(created_at) AS week
    FROM support_tickets
    LEFT JOIN agents USING (agent_id)
    LEFT JOIN members USING (member_id)
    LEFT JOIN survey_responses USING (ticket_id, member_id)
)
SELECT 'dashboard_data' AS output_name, count(*) AS row_count, count(*) AS ticket_total FROM wide
UNION ALL SELECT 'agent_weekly_summary', count(DISTINCT row(agent_id, week)), count(*) FROM wide
UNION ALL SELECT 'daily_metrics', count(DISTINCT day), count(*) FROM wide
UNION ALL SELECT 'team_csat_trends', count(DISTINCT row(team, week)), count(*) FROM wide
UNION ALL SELECT 'agent_leaderboard', count(DISTINCT row(agent_id)), count(*) FROM wide
UNION ALL SELECT 'team_sla', count(DISTINCT row(team)), NULL FROM wide
UNION ALL SELECT 'daily_volume', count(DISTINCT day), count(*) FROM wide
UNION ALL SELECT 'location_csat', count(DISTINCT row(location)), NULL FROM wide
