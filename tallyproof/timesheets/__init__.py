"""Domain logic for payroll timesheets: tables, validation rules, common defects and corrections."""
