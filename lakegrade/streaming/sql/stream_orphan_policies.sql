SELECT row_id, source_entity, policy_id, customer_id
FROM bronze_policies ANTI JOIN bronze_customer USING (source_entity, customer_id)
