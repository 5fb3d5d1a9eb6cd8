SELECT full_name FROM target_objects WHERE object_type IN ('MANAGED', 'EXTERNAL')
