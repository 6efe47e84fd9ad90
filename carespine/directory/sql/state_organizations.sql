FROM {master} WHERE state = 'NY' AND entity_type = '2'
