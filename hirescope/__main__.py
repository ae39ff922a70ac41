from hirescope.cli import main

main()
