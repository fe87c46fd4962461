-- Link counts between vacancy, vacancy_roles and job_role.
SELECT 'vacancies_without_role' AS metric,
       (SELECT count(DISTINCT id) FROM vacancy WHERE id NOT IN (SELECT vacancy_id FROM vacancy_roles))::BIGINT AS value
UNION ALL SELECT 'bridge_rows', (SELECT count(*) FROM vacancy_roles)::BIGINT
UNION ALL SELECT 'bridge_repeated_rows',
       (SELECT count(*) FROM vacancy_roles)::BIGINT - (SELECT count(*) FROM (SELECT DISTINCT vacancy_id, role_id FROM vacancy_roles))::BIGINT
UNION ALL SELECT 'bridge_null_role', (SELECT count(*) FROM vacancy_roles WHERE role_id IS NULL)::BIGINT
UNION ALL SELECT 'bridge_dangling_role',
       (SELECT count(*) FROM vacancy_roles WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM job_role))::BIGINT
UNION ALL SELECT 'bridge_dangling_vacancy',
       (SELECT count(*) FROM vacancy_roles WHERE vacancy_id NOT IN (SELECT id FROM vacancy))::BIGINT
UNION ALL SELECT 'roles_unused',
       (SELECT count(*) FROM job_role WHERE id NOT IN (SELECT role_id FROM vacancy_roles WHERE role_id IS NOT NULL))::BIGINT
