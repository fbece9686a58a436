${rule_counts}
