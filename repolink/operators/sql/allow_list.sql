-- The standard roles that entitle their holders.
SELECT unnest(['Ответственный', 'Менеджер', 'Major', 'Manager', 'Responsible']) AS role_name
