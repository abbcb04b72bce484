-- uses: panel_views, composite_views
SELECT client_id, sa * w_operations AS Amount_operations, sa * w_transactions AS Amount_transactions,
       sa * w_payment AS Amount_payment, sb * w_operations AS Limit_operations, sb * w_transactions AS Limit_transactions,
       sb * w_payment AS Limit_payment
FROM scaled
