"""SLA compliance and resolution times: trends, distributions, backlog and what-if analysis."""
