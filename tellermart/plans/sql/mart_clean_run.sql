FROM ${dq_scorecard}
