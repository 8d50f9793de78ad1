"""Declared schemas of the retail tables, so that readers never infer types."""

from __future__ import annotations

ADDRESS = "STRUCT<street: STRING, city: STRING, postcode: STRING>"

SCHEMAS = {
    "products": "product_id STRING, item_name STRING, department STRING, supplier STRING, "
                "weight_kg DOUBLE, list_price DECIMAL(18,2), launched DATE",
    "offices": "office_name STRING, state STRING, region_manager STRING, opened DATE",
    "sales_feed": "feed_file STRING, line_no INT, received_at TIMESTAMP_NTZ, product_id STRING, "
                  "sale_date STRING, state STRING, sales_office STRING, department STRING, "
                  "item_name STRING, quantity INT, unit_price DOUBLE",
    "sales_corrections": "correction_id BIGINT, received_at TIMESTAMP_NTZ, feed_file STRING, line_no INT, "
                         "sale_date STRING, quantity INT, unit_price DOUBLE",
    "staff": "emp_id BIGINT, emp_name STRING, emp_title STRING, department STRING, "
             f"emp_salary DECIMAL(18,2), manager_id BIGINT, hire_date DATE, address {ADDRESS}",
    "staff_intake": "intake_id BIGINT, batch_id BIGINT, record_no INT, submitted_at TIMESTAMP_NTZ, "
                    "id STRING, name STRING, department STRING, salary STRING, manager STRING, "
                    f"address {ADDRESS}",
    "staff_requests": "request_id BIGINT, batch_id BIGINT, received_at TIMESTAMP_NTZ, method STRING, "
                      "emp_id BIGINT, emp_name STRING, emp_title STRING, emp_salary DOUBLE, "
                      "present_fields ARRAY<STRING>",
    "app_logs": "ts TIMESTAMP_NTZ, level STRING, logger STRING, message STRING, ingested_at TIMESTAMP_NTZ",
    "game_titles": "rank BIGINT, title STRING, platform STRING, year STRING, genre STRING, "
                   "publisher STRING, na_sales DOUBLE, eu_sales DOUBLE, jp_sales DOUBLE, "
                   "other_sales DOUBLE, global_sales DOUBLE",
    "score_sheets": "student_id BIGINT, student_name STRING, course STRING, term STRING, score INT, "
                    "submitted_at TIMESTAMP_NTZ",
    "raw_orders": "order_ref STRING, order_items STRING, order_total DECIMAL(18,2), order_date DATE, "
                  "cust_name STRING, cust_address STRING, cust_email STRING, cust_pass STRING",
    "api_payloads": "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, endpoint STRING, status INT, body STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
