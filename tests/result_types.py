"""Expected output column types for each standard query, in column order."""

TYPE_ALIASES = {
    "decimal(18,2)": "money",
    "decimal(38,2)": "total",
    "timestamp_ntz": "time",
}

RESULT_TYPES = {
    "access_review": "bigint time string string string boolean",
    "active_employees": "bigint string string string date money",
    "adjust_salaries": "bigint string string string date bigint money boolean",
    "annual_pay_statements": "bigint int string bigint bigint total total total total total double",
    "apply_raise_requests": "bigint money money bigint bigint",
    "approve_raises_within_budget": "bigint bigint total total boolean",
    "approx_employees_paid": "string date bigint bigint bigint",
    "approx_retention_risk": "bigint bigint double int string",
    "approx_salary_bands": "bigint int bigint money",
    "assign_identity": "bigint bigint",
    "attrition_model": "bigint boolean boolean double",
    "audit_employee_changes": "string bigint string string string",
    "audit_log_append": "bigint string bigint string string string string time",
    "audit_snapshot_reconciliation": "bigint string money bigint money bigint",
    "audit_stream": "bigint string bigint string string string",
    "audit_trail_gaps": "bigint bigint bigint string string string",
    "back_pay_owed": "bigint date money total total",
    "bonus_cost_by_department": "bigint bigint total total string",
    "budget_compliance": "bigint bigint money money money string int",
    "budget_gated_raise": "bigint total total string boolean bigint total",
    "budget_runway": "bigint int total string int",
    "check_foreign_keys": "string string string bigint bigint",
    "check_not_null": "string string string bigint",
    "check_stored_tables": "string string string bigint",
    "check_type_bounds": "string string string bigint",
    "check_unique": "string string string bigint bigint",
    "commit_employee_changes": "bigint bigint string bigint string string string time",
    "consolidate_duplicate_employees": "bigint bigint bigint bigint total",
    "department_payroll_summary": "bigint string bigint decimal(38,6) total",
    "department_scorecard": "bigint bigint bigint bigint bigint total double bigint bigint total",
    "department_transfers": "int bigint bigint bigint bigint total",
    "duplicate_employee_groups": "bigint bigint bigint bigint",
    "duplicate_payments": "bigint bigint bigint date bigint total",
    "employee_name_search": "bigint bigint bigint bigint bigint",
    "enhanced_salary_adjustment": "string bigint money money",
    "expected_salary_model": "bigint boolean money double boolean",
    "headcount_by_month": "bigint date bigint total bigint bigint",
    "headcount_plan_to_target": "bigint bigint bigint bigint boolean",
    "insert_with_defaults": "bigint bigint date money money money money",
    "insert_with_lookup": "bigint string bigint bigint",
    "load_new_hires": "bigint string bigint string string string date bigint money boolean",
    "load_payroll": "bigint string bigint bigint date money money money money",
    "load_payroll_batches": "bigint bigint bigint string bigint bigint total",
    "max_affordable_raise": "bigint int decimal(5,2) total",
    "merge_employee_changes": "bigint string string string date bigint money boolean",
    "merge_employee_corrections": "bigint string string string date bigint money boolean",
    "migrate_stored_tables": "string string bigint total",
    "missed_payments": "bigint date date int",
    "month_end_run": "bigint bigint total bigint bigint total",
    "monthly_payroll_report": "bigint string bigint total total total",
    "monthly_payroll_report_literal": "bigint string bigint total total total",
    "optimal_headcount": "bigint bigint money money bigint bigint string",
    "optimal_headcount_literal": "bigint bigint money money bigint bigint string",
    "overdue_raises": "bigint bigint money date int money boolean",
    "partitioned_layout": "date bigint bigint bigint bigint total",
    "payments_outside_employment": "bigint string bigint date date total",
    "payroll_anomaly_scores": "bigint bigint bigint date string money double",
    "payroll_audit_sample": "bigint int int bigint bigint",
    "payroll_by_historic_department": "date bigint bigint total total total",
    "payroll_forecast": "bigint date total double",
    "payroll_month_over_month": "bigint date total total total total total",
    "payroll_report_reconciliation": "date string bigint total",
    "payroll_rollup": "string int string bigint bigint total total total",
    "payroll_salary_mismatch": "bigint bigint date money bigint money total",
    "payroll_year_to_date": "bigint bigint date total total total",
    "performance_bonus": "bigint bigint money int int money string",
    "post_bonuses_to_payroll": "bigint bigint date money money money money",
    "promotion_eligibility": "string string int string string",
    "promotion_raise_cost": "bigint bigint total total string int",
    "refresh_payroll_report": "date bigint bigint total total total boolean",
    "retention_risk": "bigint string string date money decimal(38,6) double int int string",
    "retention_risk_after_raise": "bigint string string bigint total",
    "salary_history": "bigint bigint money bigint time time",
    "salary_inversions": "bigint bigint money bigint bigint total",
    "sql_over_views": "string string bigint bigint total bigint",
    "stream_budget_status": "bigint bigint total string",
    "stream_denied_access": "string time bigint bigint",
    "stream_employee_upsert": "bigint string string string date bigint money boolean bigint",
    "stream_payroll_report": "date bigint bigint total total total",
    "stream_salary_history": "string bigint bigint money bigint time time string",
    "stream_unexplained_changes": "bigint time string bigint",
    "top_performers_at_risk": "bigint int bigint int money double string",
    "typed_scan": "string string bigint bigint total int",
    "unauthorized_employee_changes": "bigint bigint string string time string",
    "unused_grants": "string string string bigint time",
    "validated_write": "bigint money bigint",
    "workforce_as_of": "bigint money bigint time money",
}
