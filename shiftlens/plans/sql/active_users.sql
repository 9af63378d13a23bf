-- Active logins, values unchanged.
SELECT user_sk, external_id, active, user_name, employee_sk, full_name FROM wfm_users WHERE active
