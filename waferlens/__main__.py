from waferlens.cli import main

main()
