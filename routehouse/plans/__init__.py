"""Jobs: staging, histories, facts, marts, reports, checks and warehouse loads."""
