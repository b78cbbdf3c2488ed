SELECT t.root_id, r.* FROM {purchase_register} r JOIN {partner_tree_members} t ON t.partner_id = r.partner_id
