-- The columns of the ten tables with their rules. `lowest` is the least value allowed.
declared (table_name, column_name, type, required, size_limit, lowest, parent) AS (VALUES
    ('firm_client', 'client_id', 'issued', true, NULL, NULL, NULL),
    ('firm_client', 'last_name', 'text', true, 64, NULL, NULL),
    ('firm_client', 'first_name', 'text', true, 64, NULL, NULL),
    ('firm_client', 'title', 'text', false, 32, NULL, NULL),
    ('firm_client', 'phone', 'text', true, 16, NULL, NULL),
    ('firm_client', 'email', 'text', true, 64, NULL, NULL),
    ('firm_client', 'street', 'text', true, 64, NULL, NULL),
    ('firm_client', 'city', 'text', true, 64, NULL, NULL),
    ('firm_client', 'postcode', 'text', true, 5, NULL, NULL),
    ('job_order', 'order_id', 'issued', true, NULL, NULL, NULL),
    ('job_order', 'street', 'text', true, 64, NULL, NULL),
    ('job_order', 'city', 'text', true, 64, NULL, NULL),
    ('job_order', 'postcode', 'text', true, 5, NULL, NULL),
    ('job_order', 'start_date', 'day', false, NULL, NULL, NULL),
    ('job_order', 'end_date', 'day', false, NULL, NULL, NULL),
    ('job_order', 'description', 'text', false, 500, NULL, NULL),
    ('job_order', 'status', 'text', false, 32, NULL, NULL),
    ('job_order', 'last_modified', 'day', false, NULL, NULL, NULL),
    ('job_order', 'spec_path', 'text', false, 255, NULL, NULL),
    ('job_order', 'client_id', 'id', true, NULL, NULL, 'firm_client'),
    ('employee', 'employee_id', 'issued', true, NULL, NULL, NULL),
    ('employee', 'last_name', 'text', true, 32, NULL, NULL),
    ('employee', 'first_name', 'text', true, 32, NULL, NULL),
    ('employee', 'title', 'text', false, 32, NULL, NULL),
    ('employee', 'specialty', 'text', true, 64, NULL, NULL),
    ('employee', 'phone', 'text', true, 16, NULL, NULL),
    ('employee', 'email', 'text', true, 32, NULL, NULL),
    ('employee', 'bank_account', 'text', true, 22, NULL, NULL),
    ('employee', 'payment_symbol', 'bigint', false, 8, NULL, NULL),
    ('contractor', 'employee_id', 'id', true, NULL, NULL, 'employee'),
    ('contractor', 'company_id', 'text', true, 8, NULL, NULL),
    ('contractor', 'vat_id', 'text', true, 12, NULL, NULL),
    ('contractor', 'company_name', 'text', true, 64, NULL, NULL),
    ('staff', 'employee_id', 'id', true, NULL, NULL, 'employee'),
    ('staff', 'health_card', 'text', false, 32, NULL, NULL),
    ('staff', 'birth_date', 'day', true, NULL, NULL, NULL),
    ('staff', 'hourly_rate', 'bigint', true, 8, 1, NULL),
    ('staff', 'workload', 'text', true, 16, NULL, NULL),
    ('staff', 'paid_leave_days', 'decimal', true, NULL, 0, NULL),
    ('staff', 'unpaid_leave_days', 'decimal', true, NULL, 0, NULL),
    ('staff', 'street', 'text', true, 32, NULL, NULL),
    ('staff', 'city', 'text', true, 32, NULL, NULL),
    ('staff', 'postcode', 'text', true, 5, NULL, NULL),
    ('staff', 'id_card', 'text', true, 8, NULL, NULL),
    ('staff', 'hired_on', 'day', true, NULL, NULL, NULL),
    ('staff', 'left_on', 'day', false, NULL, NULL, NULL),
    ('staff', 'supervisor_id', 'id', false, NULL, NULL, 'staff'),
    ('buyer', 'employee_id', 'id', true, NULL, NULL, 'staff'),
    ('work_assignment', 'order_id', 'id', true, NULL, NULL, 'job_order'),
    ('work_assignment', 'employee_id', 'id', true, NULL, NULL, 'employee'),
    ('work_assignment', 'date_from', 'day', true, NULL, NULL, NULL),
    ('work_assignment', 'date_to', 'day', false, NULL, NULL, NULL),
    ('work_assignment', 'work_kind', 'text', true, 500, NULL, NULL),
    ('payslip', 'pay_month', 'month', true, NULL, NULL, NULL),
    ('payslip', 'hours', 'int', false, 5, NULL, NULL),
    ('payslip', 'wage', 'decimal', false, NULL, NULL, NULL),
    ('payslip', 'paid_leave', 'int', false, 2, NULL, NULL),
    ('payslip', 'unpaid_leave', 'int', false, 2, NULL, NULL),
    ('payslip', 'bonus', 'bigint', false, 8, NULL, NULL),
    ('payslip', 'employee_id', 'id', true, NULL, NULL, 'employee'),
    ('equipment', 'equipment_id', 'issued', true, NULL, NULL, NULL),
    ('equipment', 'kind', 'text', true, 32, NULL, NULL),
    ('equipment', 'price', 'decimal', true, NULL, 0, NULL),
    ('equipment', 'state', 'text', true, 500, NULL, NULL),
    ('equipment', 'bought_on', 'day', true, NULL, NULL, NULL),
    ('equipment', 'contract_path', 'text', false, 255, NULL, NULL),
    ('equipment', 'employee_id', 'id', true, NULL, NULL, 'buyer'),
    ('material', 'material_id', 'issued', true, NULL, NULL, NULL),
    ('material', 'order_id', 'id', true, NULL, NULL, 'job_order'),
    ('material', 'employee_id', 'id', true, NULL, NULL, 'buyer'),
    ('material', 'kind', 'text', true, 32, NULL, NULL),
    ('material', 'quantity', 'decimal', true, NULL, NULL, NULL),
    ('material', 'unit', 'text', true, 16, NULL, NULL),
    ('material', 'price', 'decimal', true, NULL, 0, NULL),
    ('material', 'vendor', 'text', false, 32, NULL, NULL),
    ('material', 'ordered_on', 'day', true, NULL, NULL, NULL),
    ('material', 'contract_path', 'text', false, 255, NULL, NULL)
)
