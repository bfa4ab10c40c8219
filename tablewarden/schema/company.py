"""Schema of the company database: departments, employees, projects and project assignments."""

from tablewarden.schema.model import Field, ForeignKey, OnDelete, Table

POSTCODES = Table(
    "postcodes",
    (
        Field("postcode", "string", required=True),
        Field("city", "string"),
    ),
    key=("postcode",),
)

DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", "bigint", required=True),
        Field("department_name", "string"),
    ),
    key=("department_id",),
)

EMPLOYEES = Table(
    "employees",
    (
        Field("employee_id", "bigint", required=True),
        Field("last_name", "string"),
        Field("first_name", "string"),
        Field("born_on", "date"),
        Field("hired_on", "date"),
        Field("department_id", "bigint"),
        Field("postcode", "string"),
        Field("salary", "decimal(10,2)"),
    ),
    key=("employee_id",),
    foreign_keys=(
        ForeignKey("employee_department", "department_id", DEPARTMENTS),
        ForeignKey("employee_postcode", "postcode", POSTCODES),
    ),
)

PROJECTS = Table(
    "projects",
    (
        Field("project_id", "bigint", required=True),
        Field("project_name", "string"),
        Field("starts_on", "date"),
        Field("ends_on", "date"),
        Field("budget", "decimal(12,2)"),
    ),
    key=("project_id",),
)

ASSIGNMENTS = Table(
    "assignments",
    (
        Field("employee_id", "bigint", required=True),
        Field("project_id", "bigint", required=True),
        Field("role_name", "string"),
    ),
    key=("employee_id", "project_id"),
    foreign_keys=(
        ForeignKey("assignment_employee", "employee_id", EMPLOYEES, OnDelete.CASCADE),
        ForeignKey("assignment_project", "project_id", PROJECTS, OnDelete.CASCADE),
    ),
)

COMPANY = (POSTCODES, DEPARTMENTS, EMPLOYEES, PROJECTS, ASSIGNMENTS)
