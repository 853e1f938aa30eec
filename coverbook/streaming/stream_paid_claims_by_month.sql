{{plans/claims/paid_claims_by_month}}
