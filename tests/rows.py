"""Input row factories with valid defaults, so tests only specify the fields they care about.

All names and email addresses are synthetic.
"""

from itertools import count

_ids = count(1)


def customer(customer_id, region_name="North", **changes):
    return {
        "customer_id": customer_id,
        "full_name": f"Customer {customer_id}",
        "email": f"c{customer_id}@shop.invalid",
        "region_name": region_name,
        "registered_at": "2023-01-01",
    } | changes


def product(product_id, **changes):
    return {
        "product_id": product_id,
        "sku": f"SKU-{product_id}",
        "product_name": f"Product {product_id}",
        "category_name": "Toys",
        "unit_price": 10,
        "cost_price": 4,
        "stock_on_hand": 100,
        "reorder_point": 5,
        "last_updated": None,
    } | changes


def order(order_id, order_date="2024-06-01", customer_id=1, **changes):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
        "status": "completed",
        "loaded_at": f"{order_date} 12:00:00",
    } | changes


def item(order_id, product_id=1, quantity=1, unit_price=10):
    return {
        "item_id": next(_ids),
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": unit_price,
    }


def department(dept_id, manager_id=None, headcount_cap=10):
    return {
        "dept_id": dept_id,
        "dept_name": f"Department {dept_id}",
        "manager_id": manager_id,
        "headcount_cap": headcount_cap,
    }


def employee(emp_id, dept_id=1, **changes):
    return {
        "emp_id": emp_id,
        "full_name": f"Employee {emp_id}",
        "dept_id": dept_id,
        "grade_label": "L1",
        "salary_min": 800,
        "salary_max": 1200,
        "hire_date": "2020-01-15",
        "salary": 1000,
        "employment_status": "active",
        "gender": "F",
        "age_at_hire": 30,
    } | changes


def review(emp_id, review_year, score, promoted=0):
    return {
        "review_id": next(_ids),
        "emp_id": emp_id,
        "review_year": review_year,
        "score": score,
        "promoted": promoted,
    }


def separation(emp_id, sep_date="2024-01-10", sep_type="voluntary", reason=None):
    return {
        "sep_id": next(_ids),
        "emp_id": emp_id,
        "sep_date": sep_date,
        "sep_type": sep_type,
        "reason": reason,
    }


def ticket(**changes):
    row_id = next(_ids)
    return {
        "row_id": row_id,
        "ticket_id": f"T{row_id}",
        "created_date": "2024-01-10",
        "issue_type": "Billing",
        "channel": "Chat",
        "agent": "a1",
        "handle_time_min": "10",
        "reopened": 0,
        "csat_score": "4",
        "sla_target_min": 15,
        "exported_at": "2024-01-11 08:00:00",
    } | changes


def sale(product_id="P1", unit_price=10.0, cost_price=4.0, **changes):
    return {
        "product_id": product_id,
        "category": "Tea",
        "supplier": "S1",
        "unit_price": unit_price,
        "cost_price": cost_price,
        "discount_pct": 0.0,
        "sell_price": unit_price,
        "units_sold": 1,
        "week_no": 30,
    } | changes


def booking(booking_id, booking_date="2024-01-10", **changes):
    return {
        "entry_id": next(_ids),
        "booking_id": booking_id,
        "logged_at": "2023-12-01 09:00:00",
        "site_id": 1,
        "site_desks": 10,
        "booking_date": booking_date,
        "tier": "Flex",
        "cancelled": False,
        "units": 1,
        "amount": 20,
    } | changes


def cost_line(cost_type, base_estimate, spend_date="2024-01-03", **changes):
    return {
        "line_id": next(_ids),
        "project_id": 1,
        "cost_type": cost_type,
        "spend_date": spend_date,
        "base_estimate": base_estimate,
        "budget": None,
        "change_orders": None,
    } | changes
