SELECT '{' || concat_ws(',',
    '"order_date":"' || order_date || '"',
    '"channel":' || to_json(channel),
    '"category":' || to_json(category),
    '"order_currency":' || to_json(order_currency),
    '"order_count":' || order_count,
    '"units_sold":' || units_sold,
    '"gross_sales":' || gross_sales,
    '"avg_line_total":' || avg_line_total,
    strftime(processed_at, '"processed_at":"%Y-%m-%dT%H:%M:%S.%fZ"')
) || '}' AS json_line
FROM published_summary
